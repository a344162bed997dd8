"""Path templates on made-up addresses."""

from cartolog.llm.url_templates import judge_urls

RULES = (("a.com/x/y/z/bad/", "block"), ("a.com/x/y/z/good/", "allow"), ("net/es/", "block"), ("b.net/en/", "allow"))


def _judge(spark, urls):
    rows = judge_urls(spark.createDataFrame(list(enumerate(urls)), "page_id long, url string"), RULES).collect()
    return {urls[r.page_id]: r for r in rows}


def test_deep_branches_and_bare_addresses(spark):
    labelled = [f"http://a.com/x/y/z/{kind}/p{i}" for kind in ("bad", "good") for i in range(20)]
    labelled += [f"http://b.net/{lang}/{i}" for lang in ("es", "en") for i in range(20)]
    asked = ["http://a.com/x/y/z/bad", "http://a.com/x/y/z/good", "http://b.net/es", "http://b.net/en", "http://c.org/es/7", "http://c.org/en/7"]
    got = _judge(spark, labelled + asked)
    assert [got[u].verdict for u in asked] == ["block", "allow", "block", "allow", "block", "allow"]
    assert all(got[u].rule is None for u in asked)
    assert (got[asked[0]].template, got[asked[2]].template) == ("/x/y/z/bad", "/es")


def test_any_depth_ends(spark):
    long = "/".join(["s"] * 3000)
    urls = [f"http://d.org/{long}/{end}" for end in ("a", "b", "b", "b/c")] + ["http://d.org", "http://d.org//", None, "", "x"]
    got = _judge(spark, urls)
    assert len(got) == len(set(urls)) and {r.verdict for r in got.values()} == {"allow"}


def test_rare_segments_are_one_template(spark):
    names = [f"{a}{b}{c}" for a in "abcdefg" for b in "hijklmn" for c in "opqrs"]
    got = _judge(spark, [f"http://b.net/es/{name}/end" for name in names] + [f"http://e.net/{name}" for name in names])
    assert {r.template for u, r in got.items() if "e.net" in u} == {"/*"}
    assert len(names) > 200
