"""Quality measures against plain counts, and boilerplate on small hosts."""

import re
from collections import Counter

from tablemine.llm import quality_rules as rules


def plain_measures(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
    seen = Counter(windows)
    covered = {i + k for i, w in enumerate(windows) if seen[w] > 1 for k in range(5)}
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered)


def test_measures(documents, words):
    texts = ["", " \n\t", "a b c d e a b c d e f", "x\nx\n x\nx ", "é # *$\r\n<>", words(1, 3000) + " " + words(1, 6), "same " * 50, "l1 l2\n\nl1 l2\n"]
    got = rules.judge_documents(documents([(i, t, None) for i, t in enumerate(texts)] + [(99, None, "h")])).collect()
    for r in got:
        n, *others = plain_measures(texts[r["doc_id"]] if r["doc_id"] < 99 else "")
        assert (r["n_words"], r["word_chars"], r["n_symbols"], r["n_dup_lines"], r["n_repeat_words"]) == (n, *others)
        assert r["base_failed"] == (n < 10 or 100 * others[-1] > 20 * n) and (r["kept"] == (not r["base_failed"]))


def test_shared_lines(documents, words):
    boilerplate = words(500, 30)
    rows = [(i, f"{words(i, 40)}\n{boilerplate.upper()}  ", "h") for i in range(30)]
    rows += [(100, f"{words(100, 11)}\n{boilerplate}\n", "h"), (101, f"{words(101, 40)}\n{boilerplate}", "other")]
    rows += [(200 + i, words(200, 40), "h") for i in range(60)]  # copies of one text are one document
    docs = documents(rows)
    verdicts = {r["doc_id"]: r for r in rules.judge_documents(docs).collect()}
    assert {i for i, r in verdicts.items() if not r["kept"]} == {100}
    assert {i for i, r in verdicts.items() if r["removed_lines"]} == {*range(30), 100}
    kept = {r["doc_id"]: r["text"] for r in rules.keep_good_documents(docs).collect()}
    assert kept[3] == words(3, 40) and kept[101] == rows[31][1] and kept[200] == words(200, 40) and 100 not in kept


def test_empty_table(documents):
    assert rules.judge_documents(documents([])).count() == 0
    assert rules.keep_good_documents(documents([])).count() == 0


def test_rows_with_repeated_and_null_ids_stay_once_each(documents, words):
    rows = [(None, words(1, 40), "a"), (None, words(2, 40), None), (3, words(3, 40), "a"), (3, words(3, 40), "a"), (3, words(4, 40), "a"), (3, "short", "a")]
    kept = rules.keep_good_documents(documents(rows)).collect()
    assert sorted(r["text"] for r in kept) == sorted(t for _, t, _ in rows[:5])


def test_the_limit_does_not_rise_with_the_host(documents, words):
    licence, rows = words(500, 60), [(i, words(i, 30), "large") for i in range(1000)]
    rows += [(2000 + i, f"{words(2000 + i, 12)}\n{licence}", "large") for i in range(25)]
    rows += [(3000 + i, f"{words(3000 + i, 12)}\n{licence}", "small") for i in range(5)] + [(3010, words(3010, 30), "small")]
    rows += [(4000 + i, f"{words(4000 + i, 12)}\n{licence}", "rare") for i in range(5)] + [(4010 + i, words(4010 + i, 30), "rare") for i in range(30)]
    rejected = {r["doc_id"] for r in rules.judge_documents(documents(rows)).where("not kept").collect()}
    assert rejected == {*range(2000, 2025), *range(3000, 3005)}


def test_short_lines_are_boilerplate_only_as_part_of_a_full_line(documents, words):
    notice = words(900, 25)
    rows = [(i, f"Introduction\n{words(i, 40)}\n}}\n{words(5000 + i, 40)}", "h") for i in range(50)]
    rows += [(100 + i, f"Introduction\n{words(100 + i, 40)}\nVersion 2\n\n{notice}\nAll rights", "h") for i in range(30)]
    # The made-up heading stands under the notice in few of the documents that have the notice.
    rows += [(200 + i, f"{notice}\nIntroduction\n{words(200 + i, 40)}", "h") for i in range(21)]
    rows += [(300 + i, words(300 + i, 40), "h") for i in range(400)]
    kept = {r["doc_id"]: r["text"] for r in rules.keep_good_documents(documents(rows)).collect()}
    assert len(kept) == len(rows) and all(kept[i] == text for i, text, _ in rows if i < 100 or i >= 300)
    assert kept[107] == f"Introduction\n{words(107, 40)}\n" and kept[207] == f"Introduction\n{words(207, 40)}"


def test_texts_with_very_many_short_lines(documents, words):
    text = words(1, 3000) + "\n}" * 600_000 + "\n" + words(2, 3000)
    kept = rules.keep_good_documents(documents([(1, text, None), (2, "}\n" * 500_000, None), (3, "\n" * 2_000_000 + words(3, 20), None)])).collect()
    assert {r["doc_id"] for r in kept} <= {1, 3} and all(r["text"] == text for r in kept if r["doc_id"] == 1)
