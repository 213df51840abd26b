"""gmvkit: GMV reporting over purchase change logs, built on Spark DataFrames.

The package turns three change logs (``purchase``, ``purchase_extra_info``,
``product_item``) into revenue rankings and a versioned daily GMV fact
(``fct_gmv_diario``), and reads that fact as it stands now or as it was known
at any earlier instant.

Layout:

* ``sources``    reading tables, arrival-day slices, the fact as CSV
* ``functions``  column expressions: eligibility, clocks, money comparison
* ``operators``  reusable DataFrame operators: latest version, top-k, as-of
* ``plans``      end-to-end reports and jobs built from the operators
* ``sinks``      the versioned fact table and kept state tables
* ``streaming``  Structured Streaming variants of the state and totals
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
