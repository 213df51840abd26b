"""Secrets in texts. All tokens, keys and checksums here are random and made up for the tests."""

import random

from gmvkit.llm import personal_data
from tests.llm.test_operators import prose

SECRETS = ['token = "{hex}"', "password: {mixed}", "export API_KEY={mixed}", "Authorization: Bearer {mixed}",
           "client_secret='{hex}'", "aws AKIA{upper}"]
PUBLIC = ["commit {hex}", "sha256: {hex}", "see /static/{hex}/page", "etag=\"{hex}\"", "some-longer-words-in-part-2-of-it",
          "internationalisation2024", "uuid {hex}"]


def _filled(chosen: random.Random, form: str) -> tuple[str, int, int]:
    """The form with a random string in it, and where that string lies."""
    letters = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
    made = {"hex": "".join(chosen.choice("0123456789abcdef") for _ in range(39)) + "7",
            "mixed": "".join(chosen.choice(letters + letters.lower()) for _ in range(31)) + "4",
            "upper": "".join(chosen.choice(letters) for _ in range(15)) + "2"}
    text = form.format(**made)
    value = next((v for k, v in made.items() if "{" + k + "}" in form), text)
    start = text.index("AKIA") if "AKIA" in text else text.index(value)
    return text, start, text.index(value) + len(value)


def test_secrets_are_found_and_public_strings_left_alone(spark):
    chosen, rows, planted = random.Random(11), [], {}
    for k in range(600):
        before, (text, start, end) = prose(k, 8) + " ", _filled(chosen, (SECRETS if k % 2 else PUBLIC)[k // 2 % 6])
        rows.append((k, before + text + " " + prose(k + 1, 5)))
        if k % 2:
            planted[k] = (len(before) + start, len(before) + end)
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = {r["doc_id"]: [tuple(s) for s in r["secret"]] for r in personal_data.personal_data(docs).collect()}
    caught = sum(found[k] == [span] for k, span in planted.items())
    wrong = sum(bool(spans) for k, spans in found.items() if k not in planted)
    assert caught >= 0.9 * len(planted) and wrong <= 0.02 * len(rows), (caught, wrong)
    masked = {r["doc_id"]: r["text"] for r in personal_data.mask_personal_data(docs).collect()}
    k = next(k for k, span in planted.items() if found[k] == [span])
    start, end = planted[k]
    assert masked[k] == rows[k][1][:start] + "<secret>" + rows[k][1][end:]


def test_labelers_that_agree_with_the_others_weigh_more():
    chosen, votes = random.Random(2), {}
    for _ in range(4000):
        truth = chosen.choice((1, -1))
        row = tuple(truth if chosen.random() < right else -truth for right in (0.95, 0.9, 0.85, 0.5))
        votes[row] = votes.get(row, 0) + 1
    prior, weights = personal_data.labeler_weights(list(votes.items()))
    spread = [w[1] - w[-1] for w in weights]
    assert abs(prior) < 0.3 and spread[0] > spread[1] > spread[2] > 2 and abs(spread[3]) < 0.5
