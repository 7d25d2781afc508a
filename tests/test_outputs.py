"""Written text files: exact bytes, one record per line, and the promised order across parts."""

from __future__ import annotations

import glob
import os

from millrace.plans import credits, text, weblog


def file_lines(folder: str) -> list[str]:
    """Lines of the part files in part order, as written (UTF-8, no decoding quirks)."""
    lines = []
    for part in sorted(glob.glob(os.path.join(folder, "part-*"))):
        with open(part, encoding="utf-8", newline="") as f:
            content = f.read()
        assert content == "" or content.endswith("\n")
        lines += content.split("\n")[:-1] if content else []
    return lines


def utf8(s: str) -> bytes:
    return s.encode("utf-8")


def test_initial_counts_file_sorted(spark, sf001, scratch):
    back = text.initial_word_counts(spark, sf001, out_dir=f"{scratch}/initials")
    lines = file_lines(f"{scratch}/initials")
    keys = [line.split("\t")[0] for line in lines]
    assert keys == sorted(keys) and len(set(keys)) == len(keys)
    assert sorted(lines) == sorted(f"{r.initial}\t{r.n}" for r in back.collect())


def test_actor_files_in_binary_order(spark, sf001, scratch):
    counts = credits.credits_per_actor(spark, sf001, out_dir=f"{scratch}/actors")
    actors = [line.rsplit("\t", 1)[0] for line in file_lines(f"{scratch}/actors")]
    assert actors == sorted(actors, key=utf8)
    assert len(actors) == counts.count()


def test_ranking_file_order(spark, sf001, scratch):
    credits.actor_ranking(spark, sf001, out_dir=f"{scratch}/ranking")
    rows = [line.split("\t", 1) for line in file_lines(f"{scratch}/ranking/out")]
    keys = [(-int(n), utf8(actor)) for n, actor in rows]
    assert keys == sorted(keys)


def test_cast_list_file(spark, sf001, scratch):
    lists = dict(credits.cast_lists(spark, sf001, out_dir=f"{scratch}/casts").collect())
    lines = file_lines(f"{scratch}/casts")
    movies = [line.split("\t", 1)[0] for line in lines]
    assert movies == sorted(movies, key=utf8)
    assert {m: a for m, a in (line.split("\t", 1) for line in lines)} == lists
    assert all(a.endswith("; ") for a in lists.values())


def test_formatted_log_file(spark, sf001, scratch):
    rendered = weblog.formatted_log_export(spark, sf001, out_dir=f"{scratch}/log")
    assert sorted(file_lines(f"{scratch}/log")) == sorted(r.line for r in rendered.collect())


def test_word_count_folders(spark, sf001, scratch):
    back = text.word_counts(spark, sf001, out_dir=f"{scratch}/words")
    folders = sorted(glob.glob(f"{scratch}/words/bucket=*"))
    assert folders and all(file_lines(f) for f in folders)
    seen = 0
    for folder in folders:
        bucket = int(folder.rsplit("=", 1)[1])
        words = [line.rsplit("\t", 1)[0] for line in file_lines(folder)]
        assert words == sorted(words, key=utf8)
        for word in words:
            first = word[0]
            expected = ord(first) - 96 if "a" <= first <= "z" else 0
            assert bucket == expected, (bucket, word)
        seen += len(words)
    assert seen == back.count()
