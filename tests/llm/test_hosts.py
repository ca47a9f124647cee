"""URL rules and host reputation."""

from lockdesk.llm import hosts

RULES = {"org/": "allow", "a.org/x": "block", "bad.com/": "block", "good.com/": "allow"}


def test_verdicts(spark):
    urls = [None, "", "no scheme", "HTTP://WWW.A.ORG/x1?q=://y", "http://xa.org/x", "http://a.org", "http://É.Org/#f", "x://a.org?p/x",
            "http://other.net/"]
    urls += [f"http://h{i % 3}.bad.com/{i}" for i in range(40)] + [f"http://good.com/{i}" for i in range(40)]
    pages = spark.createDataFrame([(i, u, "x") for i, u in enumerate(urls)], "page_id long, url string, host string")
    got = {r.page_id: r for r in hosts.judge(pages, RULES).collect()}
    assert len(got) == len(urls)
    assert [(got[i].host, got[i].path, got[i].rule) for i in range(8)] == [
        ("", "", None), ("", "", None), ("", "", None), ("www.a.org", "/x1", "a.org/x"), ("xa.org", "/x", "org/"), ("a.org", "", None),
        ("É.org", "/", "org/"), ("a.org", "", None)]
    assert got[3].verdict == "block" and got[4].verdict == "allow" and got[8].verdict == "allow"
    assert hosts.judge(pages.limit(0), RULES).count() == 0


def test_hosts_are_judged_by_the_labels_of_their_documents(spark):
    ends = ["", "/", ".html", "?page=2", "#top"]
    urls = [f"http://{'bad' if i < 60 else 'good'}.net/en/{i}{ends[i % 5]}" for i in range(120)] + ["http://bad.net/about"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    labels = spark.createDataFrame([(i, i < 60) for i in range(120) if i % 3], "doc_id long, bad boolean")
    got = {r.page_id: r.verdict for r in hosts.judge(pages, RULES, labels).collect()}
    assert got == {i: "allow" if 60 <= i < 120 else "block" for i in range(121)}


def test_reputation_shrinks_to_the_domain(spark):
    rows = [("a.bad.com", True)] * 60 + [("b.bad.com", True)] * 60 + [("new.bad.com", None)] + [("x.good.com", False)] * 80
    rows += [("y.good.com", True)] + [("y.good.com", None)] + [(None, None)]
    rate = {r.host: r for r in hosts.reputation(spark.createDataFrame(rows, "host string, bad boolean")).collect()}
    assert rate["new.bad.com"].bad_rate > 0.8 > 0.5 > rate["y.good.com"].bad_rate > rate["x.good.com"].bad_rate
    assert all(r.bad_rate_low <= r.bad_rate for r in rate.values())
