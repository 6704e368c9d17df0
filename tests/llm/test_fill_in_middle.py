"""Fill-in-the-middle texts against a plain version that cuts Python strings."""

import hashlib
import random

from featureworks.llm import fill_in_middle

SCHEMA = "doc_id long, text string, form string, output string, n string"


def plain_version(doc_id, text):
    text = text or ""
    digest = hashlib.sha256(f"1:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h1, h2, h3, h4 = (int(digest[i:i + 8], 16) for i in range(0, 32, 8))
    n = len(text)
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or h3 % 100 >= 90:
        return n, "plain", None, None, text
    first, last = sorted((h1 % (n + 1), h2 % (n + 1)))
    prefix, middle, suffix = text[:first], text[first:last], text[last:]
    if h4 % 100 < 20:
        return n, "spm", first, last - first, f"<S>{suffix}<P>{prefix}<M>{middle}"
    return n, "psm", first, last - first, f"<P>{prefix}<S>{suffix}<M>{middle}"


def made_rows():
    """Made-up texts of all character widths, pieces of markers, nulls, repeated rows and a long text."""
    rng = random.Random(5)
    letters = ["a", "é", "語", "😀", "<", ">", "<S", "P>", "M", "\n", "\x00"]
    rows = [(i, "".join(rng.choice(letters) for _ in range(rng.choice([0, 1, 2, 3, 40]))), "x", None, "y") for i in range(3000)]
    rows += [(5000, None, None, None, None), (None, "no id", None, None, None), (5001, "é語😀" * 700_000, None, None, None), rows[1]]
    return rows + [(5002 + i, f"a{m}b", None, None, None) for i, m in enumerate(("<P>", "<S>", "<M>"))]


def test_texts_are_cut_and_restored(spark):
    rows = made_rows()
    made = fill_in_middle.fill_in_middle(spark.createDataFrame(rows, SCHEMA).repartition(5))
    got = fill_in_middle.restore(made).collect()
    key = lambda r: str(r)
    assert sorted([(r.doc_id, r.n, r.form, r.prefix_chars, r.middle_chars, r.output) for r in got], key=key) == sorted(
        [(i, *plain_version(i, text)) for i, text, *_ in rows], key=key)
    assert sorted([(r.doc_id, r.text) for r in got], key=key) == sorted([(i, text or "") for i, text, *_ in rows], key=key)
    assert {r.form for r in got} == {"plain", "psm", "spm"}
    assert fill_in_middle.restore(fill_in_middle.fill_in_middle(spark.createDataFrame([], SCHEMA))).count() == 0


def test_whole_table(spark, odd):
    sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
    want = []
    for r in spark.read.parquet(f"{odd}/documents.parquet").select("doc_id", "text").collect():
        *head, output = plain_version(*r)
        want.append((r.doc_id, *head, sha(output), sha(r.text or "")))
    got = fill_in_middle.document_fill_in_middle(spark, odd)
    assert [f.dataType.simpleString() for f in got.schema] == ["bigint", "bigint", "string", "bigint", "bigint", "string", "string"]
    assert sorted(map(str, map(tuple, got.collect()))) == sorted(map(str, want))
