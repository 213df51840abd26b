"""Finding and masking personal data and secrets by pattern rules and weakly supervised labelers.

Emails, IP addresses, card numbers and phone numbers with a country code follow
strict patterns.  Looser runs of digits are candidates for further numbers, and
long strings of letters and digits for secrets such as access tokens:
regular-expression, word-list and context labelers vote on each,
expectation-maximisation over the counts of equal votes estimates how reliable
each labeler is, and the resulting soft labels train a naive Bayes classifier of
spans, which decides.  Numbers and secrets have a classifier each.

Null texts are empty.  Positions are in code points, ends are exclusive.
Spans of one kind never overlap; a loose span never overlaps a strict one.
An empty table gives an empty result.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from gmvkit.llm.tables import read_table, staged

#: Strict kinds in report order.  Each pattern starts where no match could have started
#: before it, and its runs never give characters back, so long runs stay linear.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[ -]?[0-9])++",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
#: What a text must hold for the pattern to be worth trying.
HINTS = {"email": "@[A-Za-z0-9-]", "ip": r"[0-9]\.[0-9]", "card": "[0-9][ -]?[0-9]", "phone": r"\+[0-9]"}
LOOSE = r"(?<![A-Za-z0-9])[(]?[0-9](?:[ ().-]{0,2}[0-9]){6,18}(?![A-Za-z0-9])"

#: Words that announce a phone, card or account number.
CUES = ("phone tel telephone call fax mobile cell whatsapp contact card visa mastercard amex account "
        "telefon handy anruf karte konto appelez portable carte compte llame movil tarjeta cuenta")
#: Words that announce another kind of number.
OTHER_CUES = "version isbn issn page order invoice item article section id ref no token key hash build"

#: Long unbroken strings with a digit; tried only where a string starts, so runs stay linear.
SECRET = r"(?<![A-Za-z0-9_+/-])(?=[A-Za-z_+/-]*+[0-9])[A-Za-z0-9_+/-]{20,}+={0,2}"
SECRET_HINT = "[A-Za-z0-9_+/-]{20}"
#: Names of secrets in configuration and code, and names of values that are long but public.
SECRET_NAMES = ("token secret password passwd pwd passphrase credential credentials bearer auth authorization "
                "key apikey api_key access_key secret_key private_key client_secret access_token auth_token")
PUBLIC_NAMES = "sha sha1 sha256 sha512 md5 commit digest checksum etag revision uuid guid hash build integrity file path"
#: How widely used services start their access keys; such strings are secrets whatever stands around them.
SECRET_PREFIXES = "AKIA ASIA AIza ghp_ gho_ ghs_ github_pat_ glpat- xoxb- xoxp- xoxa- sk_live_ rk_live_ eyJ"

KINDS = [*PATTERNS]
LABELERS = ["shape", "length", "checksum", "word_list", "context"]
FEATURES = ["digits", "groups", "before", "after", "cue"]
SECRET_LABELERS = ["name", "position", "readable"]
SECRET_FEATURES = ["named", "place", "words"]
MIN_PROBABILITY = 0.8
ROUNDS = 50


def _let(value: Column, body) -> Column:
    """Evaluate ``value`` once per row and use it in ``body`` several times."""
    return F.element_at(F.transform(F.array(value), body), 1)


def _digits(found: Column) -> Column:
    return F.regexp_replace(found, "[^0-9]", "")


def passes_luhn(digits: Column) -> Column:
    """Whether the check digit of a string of digits is right."""
    def add(total: Column, at: Column) -> Column:
        digit = F.substring(F.reverse(digits), at, F.lit(1)).cast("int")
        return total + F.when(at % 2 == 1, digit).otherwise(2 * digit - F.when(digit > 4, 9).otherwise(0))

    return F.aggregate(F.sequence(F.lit(1), F.length(digits)), F.lit(0), add) % 10 == 0


def _valid(kind: str, found: Column) -> Column:
    if kind == "ip":
        part = "0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]?[0-9])"
        return found.rlike(rf"^{part}(?:\.{part}){{3}}$")
    if kind == "card":
        digits = _digits(found)
        return F.when(F.length(digits).between(16, 19), passes_luhn(digits)).otherwise(False)
    if kind == "phone":
        return F.length(_digits(found)).between(8, 15)
    return F.lit(True)


def _matches(text: Column, pattern: str, hint: str) -> Column:
    """All matches with the text before each: array of (gap, found), closed by an empty match."""
    parts = F.arrays_zip(F.split(text, pattern, -1).alias("gap"),
                         F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("found"))
    return F.when(text.rlike(hint), parts).otherwise(F.array(F.struct(
        text.alias("gap"), F.lit(None).cast("string").alias("found"))))


def _spans(parts: Column) -> Column:
    """Positions of the matches: array of (start, end, found, before, after)."""
    def step(state: Column, part: Column) -> Column:
        start = state["at"] + F.length(part["gap"])
        end = start + F.coalesce(F.length(part["found"]), F.lit(0))
        span = F.struct(start.alias("start"), end.alias("end"), part["found"].alias("found"),
                        F.right(part["gap"], F.lit(24)).alias("before"))
        return F.struct(end.alias("at"), F.concat(state["spans"], F.array(span)).alias("spans"))

    empty = F.from_json(F.lit("[]"), "array<struct<start:long,end:long,found:string,before:string>>")
    spans = F.aggregate(F.filter(parts, lambda p: p["found"].isNotNull()),
                        F.struct(F.lit(0).cast("long").alias("at"), empty.alias("spans")), step, lambda s: s["spans"])
    return _let(parts, lambda p: F.transform(spans, lambda s, i: s.withField(
        "after", F.left(F.get(p, i + 1)["gap"], F.lit(8)))))


def _has_word(text: Column, words: str) -> Column:
    return text.rlike(rf"(?i)\b(?:{'|'.join(words.split())})\b[^A-Za-z]*$")


def _judged(span: Column) -> Column:
    """A loose span with the votes of all labelers (1 personal, -1 not, 0 none) and its features."""
    found, before, after = span["found"], span["before"], F.coalesce(span["after"], F.lit(""))
    size = F.length(_digits(found))
    other = _has_word(before, OTHER_CUES) | before.rlike(r"[$€£#=/\"']\s*$") | after.rlike("^ ?[%€$°=/\"']")

    def vote(yes: Column, no: Column) -> Column:
        return F.when(yes, 1).when(no, -1).otherwise(0)

    phone_like = found.rlike(r"^\(?[0-9]{2,4}\)?[ .-][0-9]{3,4}[ .-]?[0-9]{3,4}$")
    card_like = found.rlike("^[0-9]{4}([ -]?)[0-9]{4}\\1[0-9]{4}\\1[0-9]{4}$")
    votes = {"shape": vote(phone_like | card_like, found.rlike(r"^[0-9]{1,3}(?:\.[0-9]{3})+$|[.( -]{2}")),
             "length": vote(size.isin(10, 11, 16), size.isin(7, 8, 13, 14)),
             "checksum": F.when(size < 15, 0).when(passes_luhn(_digits(found)), 1).otherwise(-1),
             "word_list": vote(_has_word(before, CUES), _has_word(before, OTHER_CUES)),
             "context": vote(before.rlike(r"(?:^|[\s:(])$") & after.rlike(r"^(?:$|[\s,.;)])") & ~other, other)}
    features = {"digits": size.cast("string"),
                "groups": F.size(F.split(found, "[^0-9]+")).cast("string"),
                "before": F.when(before.rlike(r"^$|\s$"), "space").when(before.rlike("[:(]$"), "open").otherwise("other"),
                "after": F.when(after.rlike(r"^$|^\s"), "space").when(after.rlike("^[.,;)]"), "close").otherwise("other"),
                "cue": F.when(_has_word(before, CUES), "yes").when(other, "no").otherwise("none")}
    return F.struct(span["start"].alias("start"), span["end"].alias("end"), found.alias("found"),
                    *(v.alias(k) for k, v in (votes | features).items()))


def _judged_secret(span: Column) -> Column:
    """A long string with the votes of its labelers (1 secret, -1 not, 0 none) and its features."""
    found, before = span["found"], span["before"]

    def named(words: str) -> Column:
        return before.rlike(rf"(?i)(?:^|[^A-Za-z0-9])(?:{'|'.join(words.split())})[^A-Za-z0-9]{{1,6}}$")

    public, secret = named(PUBLIC_NAMES), named(SECRET_NAMES)
    in_path = before.rlike(r"[/\\#@?&]$") | found.rlike("/.*/")
    assigned = before.rlike("[:=]>?\\s*[\"'`]?$")
    readable = found.rlike("[a-z]{7}|^[0-9-]*[A-Za-z]+[0-9]{0,4}$")
    votes = {"name": F.when(public, -1).when(secret, 1).otherwise(0),
             "position": F.when(in_path, -1).when(assigned & ~public, 1).otherwise(0),
             "readable": F.when(readable, -1).otherwise(0)}
    features = {"named": F.when(public, "public").when(secret, "secret").otherwise("none"),
                "place": F.when(in_path, "path").when(assigned, "value").otherwise("text"),
                "words": readable.cast("string")}
    known = found.rlike(f"^(?:{'|'.join(SECRET_PREFIXES.split())})")
    return F.struct(span["start"].alias("start"), span["end"].alias("end"), known.alias("known"),
                    *(v.alias(k) for k, v in (votes | features).items()))


def find_spans(docs: DataFrame, key: str = "doc_id") -> DataFrame:
    """The key column, one array of strict spans per kind, and the candidates beside them: ``loose`` and ``secret``."""
    text = docs.select(key, F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    loose = F.transform(_spans(_matches(F.col("text"), LOOSE, "[0-9]")), _judged)
    secret = F.transform(F.filter(_spans(_matches(F.col("text"), SECRET, SECRET_HINT)),
                                  lambda s: s["found"].rlike("[A-Za-z]")), _judged_secret)
    strict = text.select(key, loose.alias("loose"), secret.alias("secret"), *(
        F.transform(F.filter(_spans(_matches(F.col("text"), pattern, HINTS[kind])), _checker(kind)),
                    lambda s: F.struct(s["start"], s["end"])).alias(kind) for kind, pattern in PATTERNS.items()))
    taken = F.concat(*KINDS)
    return strict.withColumns({name: F.filter(name, lambda c: ~F.exists(
        taken, lambda s: (s["start"] < c["end"]) & (c["start"] < s["end"]))) for name in ("loose", "secret")})


def _checker(kind: str):
    return lambda span: _valid(kind, span["found"])


def labeler_weights(votes: list[tuple[tuple[int, ...], int]]) -> tuple[float, list[dict[int, float]]]:
    """Prior log-odds and each labeler's log-odds per vote, from counts of equal votes.

    Expectation-maximisation of a two-class model in which labelers vote
    independently; it starts from the majority of the votes.
    """
    width = len(votes[0][0])
    belief = [1 / (1 + math.exp(-sum(v))) for v, _ in votes]
    prior, weights = 0.0, [{} for _ in range(width)]
    for _ in range(ROUNDS):
        yes = sum(n * p for (_, n), p in zip(votes, belief))
        no = sum(n for _, n in votes) - yes
        prior = math.log((yes + 1) / (no + 1))
        for k in range(width):
            weights[k] = {}
            for value in (-1, 0, 1):
                y = sum(n * p for (v, n), p in zip(votes, belief) if v[k] == value)
                n_ = sum(n * (1 - p) for (v, n), p in zip(votes, belief) if v[k] == value)
                weights[k][value] = math.log((y + 1) / (yes + 3)) - math.log((n_ + 1) / (no + 3))
        scores = [prior + sum(weights[k][x] for k, x in enumerate(v)) for v, _ in votes]
        belief = [1 / (1 + math.exp(-max(-30.0, min(30.0, s)))) for s in scores]
    return prior, weights


Classifier = tuple[float, dict[str, dict[str, float]]]


def train_classifier(candidates: DataFrame, labelers: list[str], features: list[str]) -> Classifier | None:
    """Naive Bayes log-odds per feature value, learned from the labelers' soft labels.

    ``candidates`` holds one judged span ``c`` per row.  What comes back to the
    driver is counts of equal votes and of equal feature values.
    """
    votes = [(tuple(r[:-1]), r[-1]) for r in candidates.groupBy(*(f"c.{x}" for x in labelers)).count().collect()]
    if not votes:
        return None
    prior, weights = labeler_weights(votes)
    score = F.lit(prior)
    for labeler, by_vote in zip(labelers, weights):
        vote = F.col(f"c.{labeler}")
        score = score + F.when(vote == 1, by_vote[1]).when(vote == -1, by_vote[-1]).otherwise(by_vote[0])
    belief = 1 / (1 + F.exp(-score))
    values = F.explode(F.array(*(F.struct(F.lit(f).alias("feature"), F.col(f"c.{f}").alias("value")) for f in features)))
    rows = candidates.select(belief.alias("p"), values.alias("v")).groupBy("v.feature", "v.value") \
        .agg(F.sum("p").alias("yes"), F.sum(1 - F.col("p")).alias("no")).collect()
    yes, no = (sum(r[k] for r in rows if r["feature"] == features[0]) for k in ("yes", "no"))
    table: dict[str, dict[str, float]] = {f: {} for f in features}
    for r in rows:
        table[r["feature"]][r["value"]] = math.log((r["yes"] + 1) / (yes + 2)) - math.log((r["no"] + 1) / (no + 2))
    return math.log((yes + 1) / (no + 1)), table


def is_personal(span: Column, classifier: Classifier | None) -> Column:
    """Whether the classifier takes a judged span for personal data or a secret."""
    if classifier is None:
        return F.lit(False)
    score = F.lit(classifier[0])
    for feature, table in classifier[1].items():
        weight = F.lit(0.0)
        for value, odds in table.items():
            weight = F.when(span[feature] == value, odds).otherwise(weight)
        score = score + weight
    return score > math.log(MIN_PROBABILITY / (1 - MIN_PROBABILITY))


def learn_classifiers(found: DataFrame) -> tuple[Classifier | None, Classifier | None]:
    """The classifiers of loose numbers and of secrets, from the stored result of ``find_spans``."""
    return (train_classifier(found.select(F.explode("loose").alias("c")), LABELERS, FEATURES),
            train_classifier(found.select(F.explode("secret").alias("c")).where("not c.known"), SECRET_LABELERS, SECRET_FEATURES))


def personal_data(docs: DataFrame) -> DataFrame:
    """doc_id and arrays of (start, end): strict spans per kind, and added ``loose_card``, ``loose_phone``, ``secret``."""
    found = staged(find_spans(docs), "personal-data")
    classifier, of_secrets = learn_classifiers(found)
    added = F.filter("loose", lambda c: is_personal(c, classifier))

    def ends(long: bool) -> Column:
        return F.transform(F.filter(added, lambda c: (F.length(_digits(c["found"])) >= 16) == F.lit(long)),
                           lambda c: F.struct(c["start"], c["end"]))

    return found.select("doc_id", *KINDS, ends(True).alias("loose_card"), ends(False).alias("loose_phone"),
                        F.transform(F.filter("secret", lambda c: c["known"] | is_personal(c, of_secrets)),
                                    lambda c: F.struct(c["start"], c["end"])).alias("secret"))


def _replaced(text: Column, spans: Column) -> Column:
    """``text`` with every run of overlapping spans (start, end, kind) replaced by the kind of its longest one."""
    def span(start: Column, end: Column, kind: Column, size: Column) -> Column:
        return F.struct(start.alias("start"), end.alias("end"), kind.alias("kind"), size.alias("size"))

    def step(state: Column, s: Column) -> Column:
        last, size = state["last"], s["end"] - s["start"]
        joined = span(last["start"], F.greatest(last["end"], s["end"]),
                      F.when(size > last["size"], s["kind"]).otherwise(last["kind"]), F.greatest(size, last["size"]))
        apart = s["start"] >= last["end"]
        return F.struct(F.when(apart, F.concat(state["runs"], F.array(last))).otherwise(state["runs"]).alias("runs"),
                        F.when(apart, span(s["start"], s["end"], s["kind"], size)).otherwise(joined).alias("last"))

    zero = F.lit(0).cast("long")
    empty = F.from_json(F.lit("[]"), "array<struct<start:long,end:long,kind:string,size:long>>")
    runs = F.aggregate(F.array_sort(spans), F.struct(empty.alias("runs"), span(zero, zero, F.lit(""), zero).alias("last")),
                       step, lambda s: F.concat(s["runs"], F.array(s["last"])))  # the first run is the text's begin
    pieces = _let(runs, lambda all_: F.array_join(F.transform(all_, lambda r, i: F.concat(
        r["kind"], F.substring(text, (r["end"] + 1).cast("int"), (F.coalesce(
            F.get(all_, i + 1)["start"], F.length(text).cast("long")) - r["end"]).cast("int")))), ""))
    return F.when(F.size(spans) > 0, pieces).otherwise(text)


def mask_personal_data(docs: DataFrame) -> DataFrame:
    """``docs`` with every span of personal data in ``text`` replaced by its kind, as in ``<email>``.

    All spans of the original text go first, at once, so none is cut by another.
    Patterns then run again on what is left, as a number beside another one may
    only be recognized when that is gone.
    """
    classifier, of_secrets = learn_classifiers(staged(find_spans(docs), "personal-data"))

    def kinds(spans: Column, kind) -> Column:
        return F.transform(spans, lambda s: F.struct(s["start"], s["end"], kind(s).alias("kind")))

    def loose_kind(span: Column) -> Column:
        return F.when(F.length(_digits(span["found"])) >= 16, "<card>").otherwise("<phone>")

    def masked(text: Column, pattern: str, hint: str, mask) -> Column:
        return _let(_matches(text, pattern, hint), lambda parts: F.array_join(F.transform(
            parts, lambda p, i: F.concat(p["gap"], F.when(p["found"].isNull(), "").otherwise(mask(p, parts, i)))), ""))

    def strict(kind: str):
        return lambda p, parts, i: F.when(_valid(kind, p["found"]), f"<{kind}>").otherwise(p["found"])

    def loose(part: Column, parts: Column, at: Column) -> Column:
        span = F.struct(F.lit(0).alias("start"), F.lit(0).alias("end"), part["found"].alias("found"),
                        F.right(part["gap"], F.lit(24)).alias("before"),
                        F.left(F.get(parts, at + 1)["gap"], F.lit(8)).alias("after"))
        return _let(_judged(span), lambda s: F.when(
            is_personal(s, classifier), loose_kind(s)).otherwise(s["found"]))

    found = find_spans(docs.select(F.struct("*").alias("row"), "text"), "row")
    spans = F.concat(*(kinds(F.col(k), lambda s, k=k: F.lit(f"<{k}>")) for k in KINDS),
                     kinds(F.filter("loose", lambda c: is_personal(c, classifier)), loose_kind),
                     kinds(F.filter("secret", lambda c: c["known"] | is_personal(c, of_secrets)), lambda s: F.lit("<secret>")))
    text = _let(spans, lambda s: _replaced(F.col("row.text").cast("string"), s))
    out = found.select(*(text.alias(c) if c == "text" else F.col("row")[c].alias(c) for c in docs.columns))
    for kind, pattern in PATTERNS.items():
        out = out.withColumn("text", masked(F.col("text"), pattern, HINTS[kind], strict(kind)))
    return out.withColumn("text", masked(F.col("text"), LOOSE, "[0-9]", loose))


def personal_data_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and positions of personal data in every document."""
    found = personal_data(read_table(spark, data_dir, "documents"))

    def listed(kind: str, *columns: str) -> Column:
        return F.transform(F.array_sort(F.concat(*columns)), lambda s: F.concat_ws(
            ":", F.lit(kind), s["start"].cast("string"), s["end"].cast("string")))

    base = F.array_join(F.concat(*(listed(k, k) for k in KINDS)), ",")
    every = F.array_join(F.concat(listed("email", "email"), listed("ip", "ip"), listed("card", "card", "loose_card"),
                                  listed("phone", "phone", "loose_phone"), listed("secret", "secret")), ",")
    return found.select("doc_id", *(F.size(k).cast("long").alias(f"n_{k}") for k in KINDS),
                        F.sha2(base.cast("binary"), 256).alias("base_sha256"), every.alias("spans"),
                        F.size("secret").cast("long").alias("n_secret"),
                        F.size(F.concat(*KINDS, "loose_card", "loose_phone", "secret")).cast("long").alias("n_spans"))
