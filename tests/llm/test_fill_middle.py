"""Fill-in-the-middle texts against a plain model of the cuts, and back to the original text."""

import hashlib
import random
import re

import numpy as np
from pyspark.sql import functions as F

from larder.llm import fill_middle

# Made-up texts: nothing, markers inside the text, parts of markers, long words, long texts, other scripts.
ODD = [None, "", "a", "<", "<<S", "a<P>b", "x<M", "word " * 3000, "é" * 5000, "ab1 é🙂中 cd\n\x00e", "z" * 9000,
       "The same text.", "The same text.", "<S<P", "M>P>S>"]


def expected(key, text):
    """The cut as its rule states it, on lists of units."""
    text = text or ""
    units = re.findall(r"[A-Za-z]+|[^A-Za-z]", text)
    digest = hashlib.sha256(f"1:{key}".encode()).hexdigest()
    h1, h2, h3, h4 = (int(digest[i:i + 8], 16) for i in range(0, 32, 8))
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or h3 % 100 >= 90:
        return len(units), "plain", None, None, text
    low, high = sorted((h1 % (len(units) + 1), h2 % (len(units) + 1)))
    prefix, middle, suffix = ("".join(part) for part in (units[:low], units[low:high], units[high:]))
    if h4 % 100 < 20:
        return len(units), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(units), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_texts_are_cut_and_restored(spark):
    rng = random.Random(5)
    texts = ODD + ["".join(rng.choice("abCD <SPM>é🙂\n.") for _ in range(rng.randrange(60))) for _ in range(400)]
    rows = [(i, t, "kept") for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, form string").repartition(3)
    cut = fill_middle.fill_in_middle(docs).withColumn("restored", fill_middle.restore(F.col("fim.output"),
                                                                                      F.col("fim.form")))
    found = cut.collect()
    assert len(found) == len(texts)
    for row in found:
        assert tuple(row.fim) == expected(row.doc_id, row.text)
        assert row.restored == (row.text or "")
        assert row.form == "kept"
    assert {row.fim.form for row in found} == {"plain", "psm", "spm"}


def test_cuts_in_every_block():
    text = "ab é\n" * 5000
    index = fill_middle.UnitIndex(np.frombuffer(text.encode(), dtype=np.uint8))
    units = re.findall(r"[A-Za-z]+|[^A-Za-z]", text)
    for n in [0, 1, 2047, 2048, 9999, len(units) - 1, len(units)]:
        before = "".join(units[:n])
        assert index.cut(n) == (len(before.encode()), len(before))


def test_empty_table_and_null_key(spark):
    schema = "doc_id long, text string"
    assert fill_middle.fill_in_middle(spark.createDataFrame([], schema)).count() == 0
    row = fill_middle.fill_in_middle(spark.createDataFrame([(None, "some text")], schema)).first()
    assert row.fim.n == 3
