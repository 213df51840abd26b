"""Each corpus operator on small invented rows with nulls, blanks, repeats, ties and foreign columns."""

import random
import re
import tempfile
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from gmvkit.llm import (decontaminate, html_text, language, near_duplicates, packing, personal_data, quality_rules,
                        token_blocks, url_rules, warc, words)
from gmvkit.llm.tokenize import TextEncoder, tokenizer_definition

DOCS = "doc_id long, text string, lang string, id long, part string"
WORDS = [a + b for a in ("ba", "ke", "li", "mo", "nu") for b in ("r", "st", "n", "ld", "p", "x", "ck", "m")]


def prose(seed: int, words: int) -> str:
    chosen = random.Random(seed)
    return " ".join(chosen.choice(WORDS) for _ in range(words))


@pytest.fixture(scope="module")
def docs(spark):
    """Rows with clashing extra columns (id, part); phone and card numbers are made up."""
    base = prose(1, 60)
    texts = [base, base, base + " extra", prose(2, 60), None, "", " \n\t", "one", "+1 (555) 010-7788 a.b@c.example 1.2.3.4",
             "4111 1111 1111 1111, " + "9" * 5000, "é́  \x1c<|endoftext|>\x00 two  spaces\r\n", prose(3, 20_000)]
    return spark.createDataFrame([(k, t, "xx" if k % 2 else None, 7, "p") for k, t in enumerate(texts)], DOCS)


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], DOCS)


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_piecewise_encoding_equals_whole_encoding(name):
    encoder, chosen = TextEncoder(tokenizer_definition(name)), random.Random(5)
    parts = [" ", "\n", "\t", "  ", "a", "B", "'s", "'", "9", "é", "́", ".", "\x1c", "\xa0", " ", "İ", "Σ", "_", "你"]
    for _ in range(3000):
        text = "".join(chosen.choices(parts, k=chosen.randint(0, 9)))
        assert encoder.encode(text) == encoder.whole(text), repr(text)


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_ids_equal_those_of_a_plain_tokenizer(name):
    plain = Tokenizer.from_str(tokenizer_definition(name))
    special = [t.content for t in plain.get_added_tokens_decoder().values()]
    assert special
    for text in [f"one {special[0]} two", special[-1], f"a{special[0]}b{special[0]} c", special[0][:-1], "plain text\nhere"]:
        for encoder in (TextEncoder(tokenizer_definition(name)),) * 2:
            assert np.frombuffer(encoder.encode(text), "<u4").tolist() == plain.encode(text, add_special_tokens=False).ids


def test_rows_without_id_leave_other_ids_whole(spark):
    large = 1152921504606846977
    rows = spark.createDataFrame([(large, "one two"), (None, "three"), (None, None), (large + 2, "four")], "doc_id long, text string")
    packed = packing.packed_sequences(rows, tokenizer_definition(packing.TOKENIZER)).collect()
    assert sorted((r["doc_id"] or 0) for r in packed) == [0, 0, large, large + 2]
    assert sorted(r["offset"] for r in packed)[0] == 0 and len({r["sequence_id"] for r in packed}) == 1


def test_token_files_round_trip(docs, none):
    definition = tokenizer_definition(token_blocks.TOKENIZER)
    folder = tempfile.mkdtemp(prefix="tokens-")
    index = token_blocks.write_token_files(token_blocks.encode_documents(docs, definition), folder)
    stored, start = {r["doc_id"]: r for r in token_blocks.read_token_files(index, folder).collect()}, 0
    for row in docs.orderBy("doc_id").collect():
        ids = TextEncoder(definition).encode(row["text"]) + np.array([1], "<u4").tobytes()
        found = stored[row["doc_id"]]
        assert (found["start"], found["n_tokens"], bytes(found["ids"])) == (start, len(ids) // 4, ids)
        start += len(ids) // 4
    empty = tempfile.mkdtemp(prefix="tokens-")
    assert token_blocks.read_token_files(token_blocks.write_token_files(
        token_blocks.encode_documents(none, definition), empty), empty).count() == 0


def test_damaged_token_block_is_noticed():
    coder = token_blocks.Coder(token_blocks.scaled_frequencies(np.array([5, 1, 0, 9])))
    ids = np.random.default_rng(1).choice([0, 1, 3], 700_000).astype(np.uint32)
    block = coder.encode(np.array([4]), np.array([len(ids)]), ids)
    assert (coder.decode(block)[2] == ids).all()
    with pytest.raises(ValueError):
        coder.decode(block[:-400] + b"\1" * 400)


def test_packing_places_every_token_once(docs, none):
    definition = tokenizer_definition(packing.TOKENIZER)
    rows = packing.packed_sequences(docs, definition).toPandas()
    assert rows["length"].groupby(rows["sequence_id"]).sum().max() <= packing.CAPACITY
    ordered = rows.sort_values(["sequence_id", "offset"])
    assert (ordered.groupby("sequence_id")["length"].cumsum() - ordered["length"] == ordered["offset"]).all()
    texts = {r["doc_id"]: r["text"] for r in docs.collect()}
    for doc_id, pieces in rows.sort_values("piece").groupby("doc_id"):
        assert b"".join(pieces["ids"]) == TextEncoder(definition).encode(texts[doc_id]) + np.array([2], "<u4").tobytes()
    assert packing.packed_sequences(none, definition).count() == 0
    lengths = np.random.default_rng(2).integers(1, 1025, 3000)
    assert packing.assign_sequences(lengths).max() + 1 <= 1.02 * lengths.sum() / 1024


def test_near_duplicates_equal_brute_force(spark, none):
    chosen, rows = random.Random(4), [(90, None), (91, ""), (92, "solo"), (93, "SOLO")]
    for group in range(12):
        words = prose(group, 80).split()
        for copy in range(6):
            changed = [chosen.choice(WORDS) if chosen.random() < 0.015 * copy else w for w in words]
            rows.append((group * 6 + copy, " ".join(changed)))
    found = {r["doc_id"]: r["component_id"] for r in near_duplicates.near_duplicate_groups(
        spark.createDataFrame(rows, "doc_id long, text string"), width=2).collect()}
    sets = {}
    for k, text in rows:
        w = (text or "").lower().split()
        sets[k] = set(zip(w, w[1:])) if len(w) > 1 else {tuple(w)} - {()}
    group = {k: k for k in sets}
    for _ in sets:  # spread the smallest id until nothing changes
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                    group[a] = min(group[a], group[b])
    assert found == group
    assert near_duplicates.near_duplicate_groups(none).count() == 0


def test_passages_are_found_with_changed_words(spark, docs, none):
    items = [(k, prose(100 + k, 30)) for k in range(20)] + [(50, None), (51, "")]
    rows = []
    for k, text in items[:20]:
        words = text.split()
        for at in range(0, 30, 6):  # five of thirty words
            words[at] = "other"
        rows += [(k, prose(k, 40) + " " + " ".join(words).upper() + ". " + prose(k + 1, 40)), (1000 + k, prose(k, 90))]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    found = decontaminate.benchmark_passages(spark.createDataFrame(rows, "doc_id long, text string"), benchmark).collect()
    assert {(r["doc_id"], r["item_id"]) for r in found} == {(k, k) for k in range(20)}
    assert decontaminate.benchmark_passages(docs, benchmark.limit(0)).count() == 0
    assert decontaminate.benchmark_passages(none, benchmark).count() == 0


@pytest.mark.parametrize("length", [8, 20, 39, 56, 59, 100, 120, 200])
def test_passage_keys_are_selective_and_find_edited_passages(length):
    random_words = np.random.default_rng(5)
    passages = random_words.integers(1, 1 << 62, (1000, length)).astype(np.uint64)
    count = decontaminate.keys_needed(length, decontaminate.TOLERANCE)
    keys = decontaminate.sampled_keys(passages, count)
    changed = decontaminate.edited(passages, int(length * decontaminate.TOLERANCE), random_words)
    assert (keys == decontaminate.sampled_keys(changed, count)).any(axis=0).mean() >= 0.95
    assert max(np.unique(row, return_counts=True)[1].max() for row in keys) <= 10


def test_language_profiles_on_held_out_texts(spark, none):
    alphabets = {"aa": "abcde", "bb": "defgh"}
    rows = [(k, " ".join("".join(random.Random(k * 50 + j).choices(letters, k=5)) for j in range(30)), lang, 1)
            for k in range(60) for lang, letters in [list(alphabets.items())[k % 2]]]
    known = spark.createDataFrame(rows, "doc_id long, text string, lang string, score long")
    profiles = language.learn_profiles(known.where("doc_id < 40"))
    judged = {r["doc_id"]: r for r in language.identify(known.where("doc_id >= 40").drop("lang"), profiles).collect()}
    assert all(r["lang_pred"] == ("aa", "bb")[k % 2] and 0 <= r["score"] <= 1 for k, r in judged.items())
    odd = spark.createDataFrame([(1, None), (2, ""), (3, "12 !?")], "doc_id long, text string")
    assert {r["lang_pred"] for r in language.identify(odd, profiles).collect()} == {"und"}
    assert language.learn_profiles(none) == {} and language.identify(none, {}).count() == 0


def test_personal_data_is_masked(docs, none):
    masked = {r["doc_id"]: r["text"] for r in personal_data.mask_personal_data(docs).collect()}
    assert masked[8] == "<phone> <email> <ip>"
    assert masked[9].startswith("4111 1111 1111 1111") is False
    assert masked[0] == prose(1, 60)
    assert personal_data.personal_data(none).count() == 0


def test_text_statistics_equal_brute_force(docs, none):
    for r, s in zip(docs.orderBy("doc_id").collect(), quality_rules.text_statistics(docs).orderBy("doc_id").collect()):
        words = re.findall(r"[^\x20\x09-\x0D]+", r["text"] or "")
        runs = [tuple(words[k:k + 8]) for k in range(len(words) - 7)]
        seen = {x for x in runs if runs.count(x) > 1} if len(runs) < 500 else set()
        assert (s["n_words"], s["word_chars"]) == (len(words), sum(map(len, words)))
        if len(runs) < 500:
            assert s["n_repeat_words"] == len({k + j for k, x in enumerate(runs) if x in seen for j in range(8)})
    labels = docs.selectExpr("doc_id", "1 quality").limit(0)
    assert quality_rules.judge_quality(none, labels).count() == 0


def test_urls(spark):
    urls = {"http://a.com/x": ("com/", "allow"), "http://EXAMPLE.com/en/": ("example.com/en/", "block"),
            "https://www.example.com/en/1": ("www.example.com/en/", "allow"), "http://com": (None, "allow"),
            "http://x.org/free-casino/1": (None, "block"), "http://x.org/casinos": (None, "allow"),
            "no scheme": (None, "allow"), None: (None, "allow")}
    pages = spark.createDataFrame([(k, u, "r") for k, u in enumerate([*urls, "http://a.com/x"])], "page_id long, url string, rule string")
    rules = url_rules.rule_table(spark, url_rules.SITE_RULES + url_rules.WORD_RULES)
    rows = url_rules.judge_urls(pages, rules).collect()
    assert len(rows) == 9 and all((r["rule"], r["verdict"]) == urls[r["url"]] for r in rows)


def test_archives_round_trip(spark):
    pages = spark.createDataFrame([(1, "u", "same"), (2, "v\n", "same"), (3, None, None), (4, "w", ""), (None, "z", "é")],
                                  "page_id long, url string, html string")
    folder = tempfile.mkdtemp(prefix="warc-")
    index = warc.write_archives(pages, folder)
    rows = {r["page_id"]: r for r in warc.read_records(index, folder).collect()}
    assert {k: (r["record_type"], r["refers_to"], r["payload_bytes"]) for k, r in rows.items()} == {
        1: ("revisit", 2, 4), 2: ("response", None, 4), 3: ("revisit", 4, 0), 4: ("response", None, 0), None: ("response", None, 2)}
    assert warc.read_records(index.where("page_id = 2"), folder).first()["payload"] == b"same"
    assert warc.read_records(index.limit(0), folder).count() == 0


def test_page_layout():
    page = ("<title>t</title><h1>Head</h1><p>One <b>two</b>\n three<p>Four<br>five<ul><li>a<li>b<ol start=3><li>c</ol></ul>"
            "<div hidden>no</div><table><tr><th>Name<th>Qty<tr><td>fig<td>22</table><script>'</p>'</script>end &amp; more")
    assert html_text.render(html_text.parse(page)) == (
        "Head\n\nOne two three\n\nFour\nfive\n\n- a\n- b\n  3. c\n\nName  Qty\nfig   22\n\nend & more")
    for odd in ("", "<", "<p", "</p>", "<a href='x", "<!--", "<script>", "<td>a</td>", "<div>" * 20_000 + "deep"):
        html_text.render(html_text.parse(odd))


@pytest.mark.parametrize("page, text", [
    ("<p title=Joe's>It's fine here.</p>", "It's fine here."),
    ('<a href="x"">One</a> middle text <a href="y"">two</a>', "One middle text two"),
    ("<p title = 'a > b' lang=en>kept</p>", "kept"),
    ('<a href=x="y>one</a> "two"', 'one "two"'),
    ('<a href=">one</a> two', "one two"),
])
def test_stray_quotes_in_tags_hide_no_text(page, text):
    assert html_text.render(html_text.parse(page)) == text


def test_only_attributes_themselves_hide_elements():
    shown = ('<a title="A hidden valley">a</a> <b data-note="now hidden here">b</b> <i title="style=display:none">c</i> '
             '<u style="backface-visibility: hidden">d</u> ')
    gone = ("<b HIDDEN>e</b><b class=x hidden=''>f</b><b style='color:red; Display : none'>g</b><b style=visibility:hidden>h</b>")
    assert html_text.render(html_text.parse(shown + gone)) == "a b c d"


@pytest.mark.parametrize("page, text", [
    ("<div hidden><div>a</div>b</div>c", "c"),
    ("<ol><li>a<ol><li>b</li></ol></li><li>c</li></ol>", "1. a\n   1. b\n2. c"),
    ("<table><tr><td><table><tr><td>in</td></tr></table></td><td>x</td></tr><tr><td>long</td><td>y</td></tr></table>",
     "in    x\nlong  y"),
])
def test_end_tags_close_only_the_innermost_element(page, text):
    assert html_text.render(html_text.parse(page)) == text


def test_overlapping_personal_data_is_masked_whole(spark):
    # all numbers and addresses are made up for the test
    texts = {"at +99.1.42.68.53.00 now": "at <phone> now", "+99 (555) 010-7788 192.168.100.200": "<phone> <ip>",
             "é +99.1.42.68.53.00, 1.2.3.4": "é <phone>, <ip>", "me@1.2.3.4 +99 555 010 7788": "<email> <phone>",
             "none": "none", None: "", "4111 1111 1111 1111 1.2.3.4": "<card> <ip>"}
    rows = spark.createDataFrame([(None, t, "p") for t in texts], "doc_id long, text string, phone string")
    masked = personal_data.mask_personal_data(rows)
    assert masked.columns == rows.columns
    assert sorted(r["text"] for r in masked.collect()) == sorted(texts.values())


@pytest.mark.parametrize("page, text", [
    ("Note<textarea>\na &lt;b>\n  c</textarea>end", "Note a <b>\n  c end"),
    ("In <select><option>red<option selected>blue<option>green</select>.", "In blue ."),
    ("In <select><optgroup label=x><option disabled>pick<option>red<optgroup><option>blue</select>", "In red"),
    ("<select multiple><option>red</option><option>blue</option></select>", "red blue"),
    ("a<svg><title>no</title><defs><text>no</text></defs><path d='M0'/><g><text>b <tspan>c</tspan></text></g></svg>d", "a b c d"),
    ("<svg/><p>after</p>", "after"),
])
def test_fields_and_drawings_show_their_text(page, text):
    assert html_text.render(html_text.parse(page)) == text


def test_passage_search_takes_memory_for_the_given_texts_only():
    passage = " ".join(f"word{k}" for k in range(30))
    texts = pa.array([f"é {k} " + "some other text " * 30_000 + passage for k in range(40)])
    finder = decontaminate.PassageFinder(decontaminate.prepare_items([1], [passage]), decontaminate.TOLERANCE)
    ids = np.arange(40)
    list(finder.windows(ids[:1], texts[:1]))  # fills what is kept between calls
    tracemalloc.start()
    for k in (0, 39):
        (length, found), = finder.windows(ids[k:k + 1], texts[k:k + 1])
        at = np.flatnonzero(found.starts == texts[k].as_py().index(passage))
        assert length == 30 and len(at) == 1 and found.ends[at[0]] == len(texts[k].as_py())
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 4 * texts.nbytes


def test_text_parts_hold_every_row_once_and_few_bytes():
    texts = ["x" * (words.PART_BYTES // 3), None, "", "y" * (2 * words.PART_BYTES), "z", "x" * (words.PART_BYTES // 2)] * 2
    batch = pa.record_batch([pa.array(range(12)), pa.array(texts)], names=["doc_id", "text"]).slice(1)
    parts = list(words.text_parts(batch))
    assert pa.Table.from_batches(parts).to_pydict() == batch.to_pydict()
    assert all(len(x) == 1 or sum(len(t or "") for t in x[1].to_pylist()) <= words.PART_BYTES for x in parts)
    assert 1 < len(parts) < 8 and not list(words.text_parts(batch.slice(0, 0)))
