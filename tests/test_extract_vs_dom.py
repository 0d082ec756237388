"""Regex extraction on every sf0.1 capture against the same rules applied to a
parsed DOM (a brute-force, independent reading of the pages)."""

from __future__ import annotations

import datetime as dt
import hashlib
import os
import re

import pytest

from tests.dom import parse
from webfold.operators import forum, market, pages
from webfold.sources import tables as S

F_HOST, M_HOST = "https://talkhub.example.com", "https://bazaar.example.com"


@pytest.fixture(scope="module")
def raw(spark):
    return S.raw_pages(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")).cache()


@pytest.fixture(scope="module")
def captures(raw):
    return [r for r in raw.collect()]


def ok(r, complete=False):
    good = r.http_status == 200 and r.html is not None
    return good and (not complete or r.html.rstrip().endswith("</html>"))


def wallclock(s):
    try:
        return dt.datetime.strptime(s[:-5], "%Y-%m-%dT%H:%M:%S") if s else None
    except ValueError:
        return None


def seg(path, i):
    parts = path.split("/")
    return parts[i] if len(parts) >= abs(i) else None


def author(block):
    a = next((n for n in block.find_all("a") if "username" in n.classes), None)
    if a is not None:
        return seg(a.attrs.get("href", ""), -2), a.text(), a.attrs.get("href")
    s = block.find("span", "username")
    return ("None:" + s.text(), s.text(), None) if s is not None else (None, None, None)


def test_thread_messages(raw, captures):
    want = {}
    for r in captures:
        if r.page_kind != "thread" or not ok(r, complete=True):
            continue
        key = int(re.search(r"/threads/[^/?#]*\.([0-9]+)", r.url).group(1))
        arts = [n for n in parse(r.html).find_all("article") if "message--post" in n.classes]
        for pos, a in enumerate(arts, 1):
            lis = [c for c in a.find("ul", "message-attribution-opposite").children if not isinstance(c, str)]
            no = re.sub(r"\s+", "", lis[2].text())
            uid, uname, _ = author(a.find("h4", "message-name"))
            body = a.find("article", "message-body")
            wrap = body.find("div", "bbWrapper") if body is not None else None
            want[(r.capture_seq, pos)] = (key, no, "topic" if no == "#1" else "comment", a.attrs["data-content"],
                                          uid, uname, wallclock(a.find("time").attrs.get("datetime")),
                                          wrap.text(skip=()) if wrap is not None else "")
    got = {(x.capture_seq, x.position): (x.thread_key, x.message_no, x.topic_type, x.post_id, x.user_id, x.user_name,
                                         x.publish_time, x.content)
           for x in forum.thread_messages(raw).collect()}
    assert len(want) > 1000
    bad = [k for k in want if got.get(k) != want[k]]
    assert not bad and set(got) == set(want), [(want[k], got.get(k)) for k in bad[:2]]


def test_topic_list_rows(raw, captures):
    want = {}
    for r in captures:
        if r.page_kind != "topic_list" or not ok(r):
            continue
        items = [n for n in parse(r.html).find_all("div") if "structItem" in n.classes]
        for pos, it in enumerate(items, 1):
            a = it.find("div", "structItem-title").find("a")
            href = a.attrs["href"]
            uid, uname, _ = author(it.find("ul", "structItem-parts"))
            start = it.find("li", "structItem-startDate").find("time").attrs.get("datetime")
            latest = it.find("time", "structItem-latestDate").attrs.get("datetime")
            extra = it.find("ul", "structItem-extraInfo")
            tags = [s.text() for s in extra.find_all("span")] if extra is not None else []
            want[(r.capture_seq, pos)] = (seg(href, -2), href, uid, uname, wallclock(start), wallclock(latest), tags)
    got = {(x.capture_seq, x.position): (x.post_id, x.topic_id, x.user_id, x.user_name, x.publish_time,
                                         x.update_time, x.tags)
           for x in forum.topic_list_rows(raw).collect()}
    assert len(want) > 1000
    bad = [k for k in want if got.get(k) != want[k]]
    assert not bad and set(got) == set(want), [(want[k], got.get(k)) for k in bad[:2]]


def test_user_profiles(raw, captures):
    want = {}
    for r in captures:
        if r.page_kind != "profile" or not ok(r):
            continue
        d = parse(r.html)
        if "problems" in d.find("title").text():
            want[r.capture_seq] = (None, d.find("div", "blockMessage").text(), None)
            continue
        name = d.find("h1", "memberHeader-name").find("span", "username").text()
        blurb = d.find("div", "memberHeader-blurbContainer").text().strip()
        img = d.find("span", "avatarWrapper")
        src = img.find("img").attrs.get("src") if img is not None else None
        want[r.capture_seq] = (name, blurb, None if src is None else F_HOST + src)
    got = {x.capture_seq: (x.user_name, x.user_description, x.avatar_url) for x in forum.user_profiles(raw).collect()}
    assert got == want


def test_feedback_and_goods(raw, captures):
    fb, gd = {}, {}
    for r in captures:
        if r.page_kind == "feedback" and ok(r, complete=True):
            d = parse(r.html)
            for pos, rv in enumerate(d.find_all("div", "singleReview"), 1):
                smalls = rv.find_all("small")
                fb[(r.capture_seq, pos)] = (rv.find("strong").text().strip(), smalls[0].text().strip(),
                                            smalls[1].text().strip(), rv.find("p").text().strip())
        if r.page_kind == "goods" and ok(r):
            d = parse(r.html)
            rows = {}
            details = d.find("div", "singleItemDetails")
            for tr in details.find_all("tr") if details is not None else []:
                cells = [c for c in tr.children if not isinstance(c, str)]
                rows.setdefault(cells[0].text().strip(), cells[1].text().strip())
            panes = d.find_all("div", "tab-pane")
            pane = lambda i: panes[i].text().strip() if len(panes) > i else None
            title = d.find("div", "titleHeader")
            gd[r.capture_seq] = (title.find("h3").text().strip() if title is not None else None, pane(0),
                                 rows.get("Sold by"), rows.get("Product Type"), pane(1))
    got_fb = {(x.capture_seq, x.pos): (x.name, x.manner, x.consumption, x.comment)
              for x in market.feedback_rows(raw).collect()}
    got_gd = {x.capture_seq: (x.goods_name, x.goods_info, x.user_name, x.product_type, x.policy)
              for x in market.goods_detail(raw).collect()}
    assert got_fb == fb and len(fb) > 100
    assert got_gd == gd


def test_listing_rows(raw, captures):
    want = {}
    for r in captures:
        if r.page_kind != "market_list" or not ok(r, complete=True):
            continue
        tb = parse(r.html).find_all("tbody")[1]
        for pos, tr in enumerate(tb.find_all("tr"), 1):
            c = tr.find_all("td")
            a = c[0].find("a")
            url = M_HOST + a.attrs["href"]
            cat = " >> ".join(p.strip() for p in c[1].text().split(">>"))
            ship = c[2].text()
            price = c[3].text().replace(" ", "").replace("\n", "")
            vend = c[4].find("a")
            rest = c[4].text().replace(vend.text(), "", 1).strip()
            want[(r.capture_seq, pos)] = (url, hashlib.md5(url.encode()).hexdigest(), a.text().strip(), cat,
                                          ship.split(" / ")[0].strip(),
                                          ship.split(" / ", 1)[1].strip() if " / " in ship else None,
                                          price, vend.text(), rest)
    got = {(x.capture_seq, x.position): (x.goods_url, x.goods_id, x.goods_name, x.crawl_category, x.ship_from,
                                         x.ship_to, x.price, x.user_name, x.vendor_rank)
           for x in market.market_listing_rows(raw).collect()}
    assert got == want and len(want) > 100


def test_page_archive(raw, captures):
    want = {}
    for r in captures:
        if not ok(r):
            continue
        d = parse(r.html)
        # titles are kept as raw markup text (entities not decoded), trimmed
        m = re.search(r"(?s)<title[^>]*>(.*?)</title>", r.html)
        want[r.capture_seq] = (m.group(1).strip() if m else None, d.text())
    got = {x.capture_seq: (x.title, x.text) for x in pages.page_archive(raw).collect()}
    diffs = [k for k in want if got.get(k) != want[k]]
    assert not diffs, [(want[k], got.get(k)) for k in diffs[:1]]


def _messages(captures):
    for r in captures:
        if r.page_kind == "thread" and ok(r, complete=True):
            for a in (n for n in parse(r.html).find_all("article") if "message--post" in n.classes):
                lis = [c for c in a.find("ul", "message-attribution-opposite").children if not isinstance(c, str)]
                yield r, a, re.sub(r"\s+", "", lis[2].text())


def test_quotes_reactions_images(raw, captures):
    quotes, reacts, imgs = {}, {}, {}
    for r, a, no in _messages(captures):
        pid = a.attrs["data-content"]
        body = a.find("article", "message-body")
        if no != "#1" and body is not None:
            bq = next((n for n in body.find_all("blockquote") if "bbCodeBlock" in n.classes), None)
            title = bq.find("div", "bbCodeBlock-title") if bq is not None else None
            if title is not None:
                link = title.find("a")
                sel = link.attrs.get("data-content-selector") if link is not None else None
                quotes[(r.capture_seq, pid)] = (sel.split("#")[-1] if sel is not None else None,
                                                title.text().replace(" said:", ""))
        bar = a.find("a", "reactionsBar-link")
        if bar is None:
            reacts[(r.capture_seq, pid)] = None
        else:
            t, b = bar.text(), len(bar.find_all("bdi"))
            reacts[(r.capture_seq, pid)] = int(t.split(" ")[-2]) + b if "others" in t else (b or 1)
        if body is not None:
            seen = {}
            for im in body.find_all("img"):
                alt, src = im.attrs.get("alt"), im.attrs.get("src")
                if not alt or src is None or src.startswith("data:image/gif"):
                    continue
                seen[alt] = src if src.startswith("http") else F_HOST + src
            for alt, src in seen.items():
                imgs[(r.capture_seq, pid, alt)] = src
    msgs = forum.thread_messages_full(raw)
    assert {(x.capture_seq, x.post_id): (x.quoted_post_id, x.quoted_user_name)
            for x in forum.quote_edges(msgs).collect()} == quotes
    assert {(x.capture_seq, x.post_id): x.thumbs_up for x in forum.reaction_counts(msgs).collect()} == reacts
    assert {(x.capture_seq, x.post_id, x.image_name): x.image_url
            for x in forum.image_entries(msgs).collect()} == imgs
    assert len(quotes) > 100 and len(imgs) > 100


def test_meta_categories_boards_counters(raw, captures):
    metas, cats, boards, counters = {}, {}, set(), {}
    for r in captures:
        if r.html is None:
            continue
        d = parse(r.html)
        m = {}
        for t in d.find_all("meta"):
            if r.platform == "talkhub" and "charset" in t.attrs:
                m["charset"] = t.attrs["charset"]
                continue
            k = t.attrs.get("name", t.attrs.get("property", t.attrs.get("http-equiv")))
            if k is not None and "content" in t.attrs:
                m[k] = t.attrs["content"]
        if d.find("meta") is not None:
            metas[r.capture_seq] = m
        if not ok(r):
            continue
        if r.page_kind == "market_home":
            ul = next(n for n in d.find_all("ul") if "sidebar" in n.classes)
            for pos, li in enumerate(li for li in ul.children if not isinstance(li, str)):
                rest = "".join(c for c in li.children if isinstance(c, str))
                num = re.search(r"\(([^)]*)\)", rest)
                val = re.sub(r"[()\s]", "", num.group(1)) if num else ""
                cats[(r.capture_seq, pos + 1)] = (li.find("a").text().strip(), int(val) if val.isdigit() else None)
        if r.page_kind == "home":
            for blk in (n for n in d.find_all("div") if "block--category" in n.classes):
                for h3 in blk.find_all("h3", "node-title"):
                    a = h3.find("a")
                    if a.text() != "Trash":
                        href = a.attrs["href"]
                        boards.add((r.capture_seq, a.text(), href if href.startswith("http") else F_HOST + href))
            side = d.find("div", "p-body-sidebar")
            vals = [dd.text() for dd in side.find_all("dd")][:10]
            counters[r.capture_seq] = [int(v.replace(",", "")) if v.replace(",", "").isdigit() else None for v in vals]
    # meta values are kept exactly as written; the parser decodes entities, so decode ours to compare
    import html as _html
    assert {x.capture_seq: {k: _html.unescape(v) for k, v in x.meta.items()}
            for x in pages.page_meta_map(raw).collect()} == metas
    assert {(x.capture_seq, x.position): (x.label, x.goods_count)
            for x in market.market_categories(raw).collect()} == cats and cats
    assert {(x.capture_seq, x.board_name, x.board_url) for x in forum.board_directory(raw).collect()} == boards
    got = {x.capture_seq: [x.scale[k] for k in forum.SITE_COUNTERS] for x in forum.forum_site_stats(raw).collect()}
    assert got == counters and counters
