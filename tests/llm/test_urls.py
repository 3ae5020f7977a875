from __future__ import annotations

from shoplane.llm import urls

RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}
CASES = {
    "http://A.example.NET/en/1?x": ("a.example.net", "/en/1", "example.net/en/", "allow"),
    "http://a.example.net/EN/1": ("a.example.net", "/EN/1", "net/", "block"),
    "https://notexample.com/de/1": ("notexample.com", "/de/1", None, None),
    "https://x.example.com/de/#a": ("x.example.com", "/de/", "example.com/de/", "block"),
    "x://org/fr/://b": ("org", "/fr/://b", "org/fr/", "allow"),
    "no scheme.net/": ("", "", None, None),
    "http://net?/en/": ("net", "", None, None),
    "http://É.net/\n?": ("É.net", "/\n", "net/", "block"),
    "": ("", "", None, None),
    None: ("", "", None, None),
}


def test_rules_decide_and_the_model_does_the_rest(spark):
    model = urls.train(urls.labelled_urls(spark))
    pages = [(i, url, "h") for i, url in enumerate([*CASES, "http://online-casino.example.com/play/3", "http://www.history.example.com/en/5"])]
    found = {r.page_id: r for r in urls.judge(spark.createDataFrame(pages, "page_id long, url string, host string"), RULES, model).collect()}
    for i, (host, path, rule, verdict) in enumerate(CASES.values()):
        assert (found[i].host, found[i].path, found[i].rule) == (host, path, rule)
        assert found[i].verdict == verdict or verdict is None and found[i].verdict in ("allow", "block")
    assert [found[len(CASES)].verdict, found[len(CASES) + 1].verdict] == ["block", "allow"]
    held_out = [("casino-bets", 1), ("cheap-pills", 1), ("spam-links", 1), ("adult-x", 1), ("weather", 0), ("library", 0), ("thestation", 0), ("nature", 0)]
    rows = [(i, f"http://{name}.example.org/en/{i}", "") for i, (name, _) in enumerate(held_out)]
    judged = urls.judge(spark.createDataFrame(rows, "page_id long, url string, host string"), {}, model).select("page_id", "verdict").collect()
    assert sum((verdict == "block") == held_out[i][1] for i, verdict in judged) >= 7


def test_unwanted_sites_with_words_that_are_not_in_the_table(spark):
    unwanted = "pornofilme casinospiele pokerspieler sexkontakte erotikfilme bettingodds loanshark lottogewinn jackpotten viagrakauf".split()
    ordinary = "photographers geology watercolours choirs beekeeping sculpture carpenters astronomers lighthouse grandparents".split()
    table = urls.LABELLED_URLS.read_text()
    assert not [name for name in unwanted + ordinary if name in table]
    rows = [(i, f"http://{name}.example.org/en/{i}") for i, name in enumerate(unwanted + ordinary)]
    judged = urls.judge(spark.createDataFrame(rows, "page_id long, url string"), {}, urls.train(urls.labelled_urls(spark)))
    blocked = {r.page_id for r in judged.filter("verdict = 'block'").collect()}
    assert len([i for i in blocked if i < len(unwanted)]) >= 7
    assert len([i for i in blocked if i >= len(unwanted)]) <= 1
