from __future__ import annotations

import re

from samples import SCHEMA, documents, texts

from shoplane.llm import quality


def counts(text: str | None) -> tuple[int, int, int, int, int]:
    """Words, their characters, symbols, repeated lines and words in repeated 3-word windows, counted one by one."""
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    covered = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(3)}
    symbols = sum(c in "#*$%&|<>" for c in text)
    return len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(covered)


def test_counts_equal_those_counted_one_by_one(spark):
    found = [*texts(), "a b c\na b c\n\n \n$# a b c", "\U0001f600 ü " * 3, "one\r\none\r\n", "|" * 50_000]
    rows = quality.judge(documents(spark, found)).select(
        "row.doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"
    )
    for doc, *got, failed, kept in rows.collect():
        want = counts(found[doc])
        assert tuple(got) == want, found[doc]
        assert failed == (want[0] < 50 or 100 * want[4] > 50 * want[0])
        assert not (failed and kept)


def test_good_prose_is_kept_and_junk_goes(spark):
    good = "The river was high and the men on the old bridge waited for it to fall, as they did in every spring of that long year. " * 1
    good += "Nobody said that it would take a week, but all of them knew it and had brought bread with them to the water from their homes. "
    junk = " ".join(f"{i}$$$ %%%" for i in range(80))
    rows = quality.judge(documents(spark, [good + "Later the rain began again over the town.", junk])).select("row.doc_id", "kept")
    assert dict(rows.collect()) == {0: True, 1: False}


def test_main_path_has_no_python_and_empty_tables_work(spark):
    judged = quality.judge(spark.createDataFrame([], SCHEMA))
    assert judged.count() == 0
    assert "Python" not in judged._jdf.queryExecution().toString() and "Arrow" not in judged._jdf.queryExecution().toString()
