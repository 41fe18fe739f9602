import re

from datasets import sf
from marketlens.llm import line_dedup
from odd_rows import DOCS, STORY, by_id, documents


BLANKS = " \t\r\x0b\x0c"


def plain(docs):
    """Go through the documents in order and cut every window seen before."""
    windows, out = [], {}
    for doc, text in sorted(docs.items()):
        lines = (text or "").split("\n")
        filled = [i for i, line in enumerate(lines) if line.strip(BLANKS)]
        for start in range(max(1, len(filled) - 2) if filled else 0):
            windows.append((tuple(lines[i].strip(BLANKS) for i in filled[start:start + 3]), doc, filled[start:start + 3]))
        for at in [[i] for i in filled] + [list(pair) for pair in zip(filled, filled[1:])]:
            if len(filled) > len(at) and len(re.findall(r"[^ \t-\r]+", "\n".join(lines[i] for i in at))) > 50:
                windows.append((tuple(lines[i].strip(BLANKS) for i in at), doc, at))
    seen, gone = set(), {doc: set() for doc in docs}
    for window, doc, at in windows:
        if window in seen:
            gone[doc].update(at)
        seen.add(window)
    for doc, text in docs.items():
        lines = (text or "").split("\n")
        out[doc] = text if not gone[doc] else "\n".join(x for i, x in enumerate(lines) if i not in gone[doc])
    return out


def test_documents(spark):
    docs = {row.doc_id: row.text for row in spark.read.parquet(sf("sf0.01") + "/documents.parquet").collect()}
    found = by_id(line_dedup.document_line_dedup(spark, sf("sf0.01")))
    assert {i: row["text"] for i, row in found.items()} == plain(docs)


def test_odd_rows(spark):
    docs = documents(spark)
    cut = line_dedup.remove_repeated_lines(docs).selectExpr("doc.*", "text AS left_text", "removed_lines")
    found = by_id(cut)
    assert {i: row["left_text"] for i, row in found.items()} == plain({row[0]: row[1] for row in DOCS})
    assert found[1]["left_text"] == STORY and found[2]["left_text"] == "" and found[2]["removed_lines"] == 6
    assert found[11]["left_text"] == "First line here.\nLast line here."
    assert found[4]["left_text"] is None and found[1]["covered"] == "x"
    assert line_dedup.remove_repeated_lines(documents(spark, [])).count() == 0


def test_long_line_between_other_lines(spark):
    passage = " ".join(f"word{i}" for i in range(51))
    short = " ".join(f"word{i}" for i in range(50))
    texts = {1: f"a\n{passage}\nb\n{short}", 2: f"c\n{passage}\n{short}\nd", 3: passage, 4: f"{passage}\n\n{passage}\ne"}
    cut = line_dedup.remove_repeated_lines(spark.createDataFrame(list(texts.items()), "doc_id long, text string"))
    found = {row.doc_id: row.text for row in cut.select("doc.doc_id", "text").collect()}
    assert found == {1: texts[1], 2: f"c\n{short}\nd", 3: "", 4: "\ne"} == plain(texts)


def test_two_lines_between_other_lines(spark):
    """Two lines are a passage when they have over 50 words together, also with a blank line between them."""
    one, two, less = (" ".join(f"{name}{i}" for i in range(n)) for name, n in (("one", 25), ("two", 26), ("less", 25)))
    texts = {1: f"a\n{one}\n{two}\nb\n{one}\n{less}\nc", 2: f"d\n{one}\n\n{two}\ne", 3: f"f\n{one}\n{less}\ng",
             4: f"{one}\n{two}", 5: f"h\n{two}\n{one}\ni"}
    cut = line_dedup.remove_repeated_lines(spark.createDataFrame(list(texts.items()), "doc_id long, text string"))
    found = {row.doc_id: row.text for row in cut.select("doc.doc_id", "text").collect()}
    assert found == texts | {2: "d\n\ne", 4: ""} == plain(texts)


def test_line_ends_and_blank_lines(spark):
    """A passage is found with either line end, and lines of white space are no passage; the texts are made up."""
    blank = "one\r\n\r\n\t\r\n \r\n\r\ntwo"
    rows = [(1, "head\n" + STORY), (2, "other\r\n" + STORY.replace("\n", "\r\n")), (3, blank), (4, blank.replace("one", "uno"))]
    found = by_id(line_dedup.remove_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string"))
                  .selectExpr("doc.doc_id", "text"))
    assert {i: row["text"] for i, row in found.items()} == {1: rows[0][1], 2: "other\r", 3: rows[2][1], 4: rows[3][1]}
