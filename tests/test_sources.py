"""Ingest of raw uploads: Latin-1 lines, review CSV rows, CSV round trips."""

import datetime as dt

from lexigraph import tables
from lexigraph.sources import csv_io, ingest


def test_polarity_lines_decode_and_strip(spark):
    rows = [("polarity/pos/a.txt", 1, "café\r".encode("latin-1")),
            ("polarity/pos/a.txt", 2, b"   "),
            ("polarity/neg/b.txt", 1, "  bad\xa0".encode("latin-1"))]
    docs = ingest.ingest_polarity(spark.createDataFrame(rows, tables.SCHEMAS["polarity_lines"]))
    got = sorted((r.text, r.label, r.label_id) for r in docs.collect())
    assert got == [("bad", "negative", 0), ("café", "positive", 1)]
    again = ingest.ingest_polarity(spark.createDataFrame(rows, tables.SCHEMAS["polarity_lines"]))
    assert sorted(r.doc_id for r in docs.collect()) == sorted(r.doc_id for r in again.collect())


def review_rows(spark):
    t = dt.datetime(2026, 1, 1)
    rows = [(1, "s", "f", 1, " fine, \"quoted\"\nline ", " Positive ", t),
            (1, "s", "f", 1, " fine, \"quoted\"\nline ", " Positive ", t),
            (2, "s", "f", 2, "   ", "negative", t),
            (3, "s", "f", 3, "ok", None, t),
            (4, "s", "f", 4, "tab\tinside", "NEGATIVE", t),
            (5, "s", "f", 5, None, "positive", t),
            (6, "s", "f", 6, "meh", "neutral", t)]
    return spark.createDataFrame(rows, tables.SCHEMAS["review_rows"])


def test_review_ingest_quarantines_unusable_rows(spark):
    corpus, quarantine = ingest.ingest_reviews(review_rows(spark))
    got = {r.doc_id: (r.text, r.label, r.label_id) for r in corpus.collect()}
    assert got == {1: ('fine, "quoted"\nline', "positive", 1), 4: ("tab\tinside", "negative", 0)}
    reasons = {r.row_id: r.reason for r in quarantine.collect()}
    assert reasons == {2: "blank text", 3: "null label", 5: "null text", 6: "unknown label"}


def test_corpus_csv_round_trip(spark, tmp_path):
    corpus, _ = ingest.ingest_reviews(review_rows(spark))
    padded = corpus.selectExpr("concat(' ', text, ' ') as text", "label")
    csv_io.write_corpus_csv(padded, str(tmp_path / "csv"))
    back = csv_io.read_labeled_csv(spark, str(tmp_path / "csv"))
    assert sorted(back.select("text", "label").collect()) == sorted(padded.collect())


def test_csv_column_inference(spark, tmp_path):
    path = tmp_path / "up"
    path.mkdir()
    (path / "a.csv").write_text('body,y\n"x, y",1\n')
    df = csv_io.read_labeled_csv(spark, str(path))
    assert [tuple(r) for r in df.select("text", "label").collect()] == [("x, y", "1")]


def test_read_class_files_latin1(spark, tmp_path):
    from lexigraph.sources.files import read_class_files
    (tmp_path / "pos.txt").write_bytes("café au lait\n\n  padded  \r\n".encode("latin-1"))
    (tmp_path / "neg.txt").write_bytes("bad\nbad\n".encode("latin-1"))
    docs = read_class_files(spark, {"positive": str(tmp_path / "pos.txt"),
                                    "negative": str(tmp_path / "neg.txt")})
    got = sorted((r.label, r.text) for r in docs.collect())
    assert got == [("negative", "bad"), ("negative", "bad"), ("positive", "café au lait"),
                   ("positive", "padded")]
    assert sorted(r.doc_id for r in docs.collect()) == [0, 1, 2, 3]


def test_read_class_folders_selects_subset_and_groups(spark, tmp_path):
    from lexigraph.sources.files import read_class_folders
    for sub, group, name, text in [("train", "sci.space", "1", "orbit"), ("train", "rec.autos", "2", "car"),
                                   ("test", "sci.space", "3", "moon")]:
        folder = tmp_path / sub / group
        folder.mkdir(parents=True, exist_ok=True)
        (folder / name).write_bytes(text.encode("latin-1"))
    got = sorted((r.split, r.label, r.text) for r in read_class_folders(spark, str(tmp_path)).collect())
    assert got == [("test", "sci.space", "moon"), ("train", "rec.autos", "car"),
                   ("train", "sci.space", "orbit")]
    only = read_class_folders(spark, str(tmp_path), ["sci.space"], "train").collect()
    assert [(r.label, r.text) for r in only] == [("sci.space", "orbit")]
