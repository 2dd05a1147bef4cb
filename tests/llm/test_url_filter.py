import itertools
import random

from llm.url_filter import judge_urls


def plain(url, rules):
    if url is None or "://" not in url:
        return "", "", None, "allow"
    rest = url.split("://", 1)[1]
    cut = lambda s, ends: s[: min([s.find(c) for c in ends if c in s], default=len(s))]
    host = cut(rest, "/?#")
    path, host = cut(rest[len(host) :], "?#"), "".join(c.lower() if c.isascii() else c for c in host)
    fits = [r for r in rules if (host == r[0] or host.endswith("." + r[0])) and path.startswith(r[1])]
    best = max(fits, key=lambda r: (len(r[0]), len(r[1])), default=None)
    return host, path, best and best[0] + best[1], best[2] if best else "allow"


def test_verdicts_match_a_plain_search(spark):
    r = random.Random(3)
    hosts = [".".join(p) for n in (1, 2, 3) for p in itertools.product("abc", repeat=n)]
    rules = [(h, r.choice(["", "/", "/x/", "/x/y"]), r.choice(["allow", "block"])) for h in r.sample(hosts, 20)]
    urls = [f"http{r.choice(['', 's'])}://{r.choice(hosts)}{r.choice(['', '/', '/x/y', '/x/z?q=/x/y', '#t', '?u'])}" for _ in range(500)]
    urls += [None, "", "no address", "x://", "://a.B.c/X", "http://É.a/x/", "http://a\nb/x", "http://hot.a/x/"] + ["http://hot.a/x/"] * 300
    rows = [(i if i % 50 else None, u) for i, u in enumerate(urls)]
    pages = spark.createDataFrame([(i, u, "extra", "extra") for i, u in rows], "page_id bigint, url string, slot string, key string")
    given = spark.createDataFrame([*rules, (None, "/", "block")], "host string, path string, verdict string")
    got = sorted(map(str, map(tuple, judge_urls(pages, given).collect())))
    assert got == sorted(str((i, *plain(u, rules))) for i, u in rows)
    assert judge_urls(pages.where("false"), given).count() == 0
    assert {x.verdict for x in judge_urls(pages, given.where("false"), otherwise="block").collect()} == {"block"}
