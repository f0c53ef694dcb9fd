"""Headers of archived pages, on pages made up for the tests."""

import re

from tessella.llm.warc import REVISIT_PROFILE, header_field, read_archive, write_archive


def test_every_record_has_the_mandatory_headers(spark, tmp_path):
    pages = spark.createDataFrame([(1, "http://a", "same"), (2, "http://b", "same"), (3, None, None)], "page_id long, url string, html string")
    write_archive(pages, str(tmp_path / "a"))
    fields = ["WARC-Type", "WARC-Record-ID", "WARC-Date", "Content-Length", "WARC-Profile", "WARC-Refers-To"]
    rows = {r[1]: r for r in read_archive(spark, str(tmp_path / "a")).select(*(header_field(f) for f in fields)).collect()}
    assert all(all(r[:4]) and re.fullmatch(r"\d{4}-\d\d-\d\dT\d\d:\d\d:\d\dZ", r[2]) for r in rows.values())
    assert rows["<urn:page:1>"][4:] == (REVISIT_PROFILE, "<urn:page:2>") and rows["<urn:page:2>"][4:] == (None, None) and len(rows) == 3


def test_empty_table(spark, tmp_path):
    write_archive(spark.createDataFrame([], "page_id long, url string, html string"), str(tmp_path / "a"))
    assert read_archive(spark, str(tmp_path / "a")).isEmpty()
