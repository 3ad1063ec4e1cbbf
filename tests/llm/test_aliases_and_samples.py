"""Blocks that reach a page through its links, and samples that can be repeated."""

from __future__ import annotations

from satflow.llm import importance, url_filter


def test_block_reaches_other_spellings_of_a_link_target(spark):
    # Pages made up for the test.
    link = '<html><link rel="canonical" href="{}"></html>'
    pages = spark.createDataFrame([
        (1, "https://other.org/a", link.format("http://c.org/p/")),
        (2, "https://c.org/p", link.format("http://site.net/es/p?utm_source=x")),
        (3, "https://c.org/q", None),
        (4, "https://free.org/r", link.format("https://www.example.com/en/r#top")),
        (5, None, None), (6, "https://c.org/p", None)], "page_id bigint, url string, html string")
    found = url_filter.judge_urls(spark, pages, url_filter.alias_edges(pages), url_filter.SITE_RULES).collect()
    assert {r.page_id: r.verdict for r in found} == {
        1: "block", 2: "block", 3: "allow", 4: "allow", 5: "allow", 6: "block"}


def test_sample_does_not_depend_on_partitions(spark):
    words = "river stone light paper green"
    rows = [(i, f"{words} {i * i % 97} {'spam offer ' * (i % 5)}") for i in range(900)]
    rows += [(None, "one"), (None, "two"), (901, None), (902, "")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    wanted = docs.where("doc_id % 5 = 0").select("doc_id")

    def sample(frame, share=0.3):
        return sorted(((r.doc_id is None, r.doc_id or 0, r.draw) for r in
                       importance.resample(spark, frame, wanted, share).where("kept").collect()))

    first = sample(docs.repartition(3))
    assert len(first) == round(0.3 * len(rows))
    assert first == sample(docs.orderBy("text").repartition(7, "text"))
    draws = sorted((r.draw for r in importance.resample(spark, docs, wanted, 0.3).collect()), reverse=True)
    assert sorted((d for *_, d in first), reverse=True) == draws[:len(first)]
    assert len(sample(docs, 1.0)) == len(rows) and sample(docs, 0.0) == []
