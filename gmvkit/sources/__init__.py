"""Table readers, arrival-day slices and the fact's CSV form."""
