import re
from collections import defaultdict

import numpy as np

from cartwheel.llm.sentence_dedup import remove_repeated_passages
from cartwheel.llm.words import Texts, range_hashes, words_of


def runs_of_words(text, run=40, passage=50):
    """First words of the runs with the least hash among those of some passage."""
    data = text.encode()
    words = words_of(Texts(0, np.frombuffer(data, np.uint8), np.array([0, len(data)])))
    starts = np.arange(max(len(words.hash) - run + 1, 0))
    hashes = range_hashes(words.hash, starts, starts + run).tolist()
    width = passage - run + 1
    least = [min(hashes[i:i + width]) for i in range(len(hashes) - width + 1)]
    return sorted({j for i, value in enumerate(least) for j in range(i, i + width) if hashes[j] == value})


def expected(documents, span=3, least_words=12, run=40):
    """What is left of each changed document, from a table of all runs of sentences and the chosen runs of words."""
    split, spans = {}, defaultdict(list)
    for key, text in documents:
        parts = re.findall(r"\S.*?(?:[.!?](?=[ \n])|(?=\n)|$)\s*", text or "")
        split[key] = re.findall(r"[^ \t-\r]+[ \t-\r]*", text or "")
        words = [word.strip().lower() for word in split[key]]
        first = [0]
        for part in parts:
            first.append(first[-1] + len(part.split()))
        ranges = [(a, b) for a, b in zip(first, first[span:]) if b - a >= least_words]
        for a, b in ranges + [(a, a + run) for a in runs_of_words(text or "")]:
            spans[tuple(words[a:b])].append((key, a))
    gone = defaultdict(set)
    for words, places in spans.items():
        for key, a in sorted(places)[1:]:
            if (key, a) != min(places):
                gone[key].update(range(a, a + len(words)))
    return {key: "".join(w for i, w in enumerate(words) if i not in gone[key]).rstrip() for key, words in split.items() if gone[key]}


def check(spark, documents):
    df = spark.createDataFrame(documents, "doc_id bigint, text string")
    rows = remove_repeated_passages(df).collect()
    changed = expected(documents)
    assert len(rows) == len(documents)
    assert {r.doc_id: r.text for r in rows} == {key: changed.get(key, text) for key, text in documents}
    return changed


def test_first_occurrence_stays(spark):
    passage = "One two three four five. Six seven eight nine! Ten eleven twelve thirteen? "
    changed = check(spark, [
        (1, "Begin here. " + passage + "End of one."), (2, "Other start. " + passage.upper() + "End of two."),
        (3, passage + "Between them. " + passage), (4, "A. B. C. D."), (5, "A. B. C. D."), (6, None), (7, ""), (8, " \n "),
        (9, "no stop at all " * 50), (10, passage.replace(" ", "\n")), (11, "Same words again now. " * 40)])
    assert changed[2] == "Other start. End of two." and changed[3] == "Between them."


def test_long_passage_of_few_sentences(spark):
    def prose(name, n, stops=()):
        return " ".join(f"{name}{i}" + "." * (i in stops) for i in range(n))

    passages = [prose("one", 50), prose("two", 64, (13, 42))]
    documents = [(10 * i + j, f"{prose(f'a{i}{j}x', 30)} {passage} {prose(f'b{i}{j}x', 30)}.")
                 for i, passage in enumerate(passages) for j in range(2)]
    changed = check(spark, documents)
    assert sorted(changed) == [1, 11]
    for key, name in ((1, "one"), (11, "two")):
        left = changed[key].split()
        assert sum(word.startswith(name) for word in left) <= 20 and sum(word[0] in "ab" for word in left) == 60


def test_stored_tables(spark, small_tables_dir):
    documents = [tuple(r) for r in spark.read.parquet(f"{small_tables_dir}/documents.parquet").select("doc_id", "text").collect()]
    assert check(spark, documents)


def test_odd_rows(spark):
    text = "One two three four five. Six seven eight nine! Ten eleven twelve thirteen?"
    df = spark.createDataFrame([(1, text, 5, 1), (1, text, 5, 2), (None, text, 5, 3), (None, "Else.", 5, 4)],
                               "doc_id bigint, text string, n_sentences_removed int, hash int")
    result = remove_repeated_passages(df)
    assert result.columns == ["doc_id", "text", "hash", "n_sentences_removed"]
    assert {r.hash: r.text for r in result.collect()} == {1: "", 2: "", 3: text, 4: "Else."}
    assert remove_repeated_passages(df.limit(0)).count() == 0
