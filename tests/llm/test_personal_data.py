"""Personal data spans against plain regular expressions.  All data here is made up."""

import random
import re

from pyspark.sql import functions as F

from wayline.llm.personal_data import BASIC_KINDS, find_personal_data, listed, redacted


def luhn(number):
    digits = [int(c) for c in re.sub("[^0-9]", "", number)][::-1]
    return 13 <= len(digits) <= 19 and sum(
        d if k % 2 == 0 else 2 * d - 9 * (d > 4) for k, d in enumerate(digits)) % 10 == 0


PLAIN = (
    ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
    ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(x) <= 255 for x in m.split("."))),
    ("card", r"[0-9]([\x20-]?[0-9])+", luhn),
    ("phone", r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 9 <= len(re.sub("[^0-9]", "", m)) <= 15),
)
PARTS = ["a@b.com_x@y.org", "é", "ü1.2.3.4.5.6.7.8", "4111 1111 1111 1111", "4111-1111-1111-1111-",
         "+1 (640) 555-0953 x", "+49 30 123456", "1.2.3.256 ", " ", "\n", "001.002.3.4", "12345678901234567890",
         "@", "a@b", "a@b.c.", "+", ".", "-", "5", "0000000000000", "𝒳"]


def plain_spans(text):
    return ",".join(f"{kind}:{m.start()}:{m.end()}" for kind, pattern, valid in PLAIN
                    for m in re.finditer(pattern, text or "") if valid(m[0]))


def test_basic_kinds_match_plain_patterns(spark):
    draw = random.Random(3)
    texts = ["".join(draw.choices(PARTS, k=draw.randint(1, 9))) for _ in range(800)]
    texts += [None, "", "a" * 3000, "1" * 3000, "a.b@c.d " * 300]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(8)
    basic = listed(F.filter("spans", lambda s: s["kind"].isin(*BASIC_KINDS)))
    found = find_personal_data(docs).select("text", basic.alias("spans")).collect()
    assert [(r.text, r.spans) for r in found if r.spans != plain_spans(r.text)] == []


def test_checksums_context_and_redaction(spark):
    key = "681c09b8e90e7e8c9575180f595f646cf2969054"
    docs = spark.createDataFrame([
        (1, "account GB82 WEST 1234 5698 7654 32 ok"), (2, "account GB82 WEST 1234 5698 7654 33 ok"),
        (3, f"token = {key}"), (4, f"commit {key}"), (5, "nothing"), (6, None)], "doc_id long, text string")
    found = find_personal_data(docs).select("doc_id", redacted(F.col("text"), F.col("spans")).alias("t"))
    assert {r.doc_id: r.t for r in found.collect()} == {
        1: "account [IBAN] ok", 2: "account GB82 WEST 1234 5698 7654 33 ok", 3: "token = [KEY]",
        4: f"commit {key}", 5: "nothing", 6: None}


def test_account_number_ends_before_the_next_word(spark):
    numbers = ["DE89370400440532013000", "DE89 3704 0044 0532 0130 00", "GB82 WEST 1234 5698 7654 32",
               "NO93 8601 1117 947", "MT84MALT011000012345MTLCAST001S"]
    behind = ["", " Thanks", " BIC", " 500", " A", ", then", " DE89370400440532013000"]
    docs = spark.createDataFrame([(f"{n}{b}", f"[IBAN]{b.replace(numbers[0], '[IBAN]')}")
                                  for n in numbers for b in behind], "text string, expected string")
    # Phone and card patterns may match inside the numbers; only accounts are looked at here.
    found = find_personal_data(docs, "expected").select("doc_id", redacted(
        F.col("text"), F.filter("spans", lambda s: s["kind"] == "iban")).alias("t"))
    assert [tuple(r) for r in found.collect() if r.doc_id != r.t] == []


def test_plan_has_no_python(spark):
    plan = find_personal_data(spark.createDataFrame([], "doc_id long, text string").limit(0))
    assert "Python" not in plan._jdf.queryExecution().executedPlan().toString()
