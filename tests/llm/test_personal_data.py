"""Personal data against a plain pattern search. All names, numbers and addresses are made up for these tests."""

import hashlib
import random
import re
import time

from tidewater.llm.personal_data import (
    CERTAIN,
    document_personal_data,
    find_personal_data,
    passes_luhn,
    passes_mod_97,
    with_personal_data,
)

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def _luhn(digits):
    total = 0
    for i, d in enumerate(reversed([int(d) for d in digits])):
        total += d if i % 2 == 0 else d * 2 - 9 * (d > 4)
    return total % 10 == 0


def _valid(kind, found):
    digits = re.sub("[^0-9]", "", found)
    return {
        "email": lambda: True,
        "ip": lambda: all(int(p) <= 255 for p in found.split(".")),
        "card": lambda: 16 <= len(digits) <= 19 and _luhn(digits),
        "phone": lambda: 8 <= len(digits) <= 15,
    }[kind]()


def _plain_search(text):
    return [(k, *m.span()) for k, p in PATTERNS.items() for m in re.finditer(p, text or "") if _valid(k, m[0])]


def _random_texts(n):
    draw = random.Random(12)
    parts = ["ann", "b.c", "@", "@", "mail.example", ".", "-", "+", "%", "_", " ", "é", "😀", "١", "\n", "(", ")"]
    parts += ["4111 1111 1111 1111", "4111-1111-1111-1112", "10.0.0.1", "010.256.3.004", "+49 (30) 1234-567", "7", "0", "255", "12345678"]
    return ["".join(draw.choices(parts, k=draw.randrange(14))) for _ in range(n)]


def test_certain_kinds_equal_a_plain_pattern_search():
    for text in _random_texts(5_000):
        found = find_personal_data(text)
        assert [s[:3] for s in found if s[0] in CERTAIN] == _plain_search(text), text
        assert all(0 <= s[3] <= 1 for s in found)


def test_checksums():
    assert passes_luhn("4111111111111111") and not passes_luhn("4111111111111112")
    assert passes_mod_97("GB82WEST12345698765432") and not passes_mod_97("GB82WEST12345698765433")


def test_numbers_without_a_form_of_their_own_need_words_nearby():
    def kinds(text):
        return [s[0] for s in find_personal_data(text)]

    assert kinds("her SSN is 078-05-1120") == ["identity"] and kinds("part 078-05-1120") == []
    assert kinds("call 030 1234 5678") == ["local_phone"] and kinds("lot 030 1234 5678") == []
    assert kinds("Amex 378282246310005") == ["short_card"] and kinds("serial 378282246310005") == []
    assert kinds("pay to GB82 WEST 1234 5698 7654 32.") == ["iban"] and kinds("GB83 WEST 1234 5698 7654 32") == []
    near, far = (find_personal_data(f"{t} 10.1.2.3")[0][3] for t in ("server", "figure"))
    assert near > far


def test_long_texts_take_time_in_proportion():
    start = time.monotonic()
    for text in ("a" * 1_000_000, "7" * 1_000_000, "a.b@" * 250_000, "1.2.3." * 150_000, "+1" * 300_000, "10.0.0.1 " * 100_000):
        find_personal_data(text)
    assert time.monotonic() - start < 60


def test_columns_stay_and_nothing_has_no_spans(spark):
    docs = spark.createDataFrame([(1, None, "own"), (2, "", "own"), (3, "x@y.example", "own")], "doc_id BIGINT, text STRING, spans STRING")
    rows = with_personal_data(docs).collect()
    assert [(r.spans, [tuple(s)[:3] for s in r.personal_data.spans]) for r in rows] == [("own", []), ("own", []), ("own", [("email", 0, 11)])]
    assert with_personal_data(docs.limit(0)).count() == 0


def test_document_report_matches_the_plain_search(spark, tmp_path):
    texts = [None, "", *_random_texts(200)]
    spark.createDataFrame(list(enumerate(texts)), "doc_id BIGINT, text STRING").write.parquet(str(tmp_path / "documents.parquet"))
    rows = {r.doc_id: r for r in document_personal_data(spark, str(tmp_path)).collect()}
    assert len(rows) == len(texts)
    for i, text in enumerate(texts):
        want = _plain_search(text)
        digest = hashlib.sha256(",".join(f"{k}:{a}:{b}" for k, a, b in want).encode()).hexdigest()
        counts = [sum(k == kind for k, *_ in want) for kind in PATTERNS]
        assert [rows[i][f"n_{k}"] for k in PATTERNS] == counts
        assert rows[i].base_sha256 == digest
        assert rows[i].spans.startswith(",".join(f"{k}:{a}:{b}" for k, a, b in want))
