"""Hand-written captures for the extraction tests.  All names, hosts and texts
are made up for the tests."""

from __future__ import annotations

import datetime as dt

from webfold.sources.tables import RAW_PAGES

F_HOST = "https://talkhub.example.com"
M_HOST = "https://bazaar.example.com"

HEAD = ('<html><head><meta charset="utf-8"><title> Page &amp; Co </title>'
        '<meta name="description" content="first"><meta name="description" content="second">'
        '<meta name="robots"><meta property="og:title" content="OG"><meta http-equiv="X-UA" content="IE">'
        '<script>var a = "<b>x</b>";</script><style>.x{}</style></head><body><!-- note -->')

HOME = HEAD + (
    '<div class="p-body"><div class="p-body-main">'
    '<div class="block block--category"><h3 class="node-title"><a href="/forums/general.1/">General</a></h3>'
    '<h3 class="node-title"><a href="/forums/general.1/">General</a></h3></div>'
    '<div class="block block--category"><h3 class="node-title"><a href="https://other.example.com/x/">Other</a></h3></div>'
    '<div class="block block--category"><h3 class="node-title"><a href="/forums/trash.9/">Trash</a></h3></div>'
    '</div><div class="p-body-sidebar"><div class="block">'
    + "".join(f'<dl class="pairs pairs--justified"><dt>N{i}</dt><dd>{v}</dd></dl>'
              for i, v in enumerate(["1,234", "2", "3", "4", "x", "6", "7", "8", "9", "10", "11"]))
    + '</div></div></div></body></html>')

TOPIC_LIST = HEAD + (
    '<div class="structItemContainer-group">'
    '<div class="structItem structItem--thread"><div class="structItem-title">'
    '<a href="/threads/alpha-beta.101/">Alpha &amp; Beta</a></div>'
    '<ul class="structItem-parts"><li><a href="/members/ann.7/" class="username" data-user-id="7">ann</a></li>'
    '<li class="structItem-startDate"><time class="u-dt" datetime="2026-03-01T10:00:00+0800">d</time></li></ul>'
    '<ul class="structItem-extraInfo"><li><a href="/tags/a"><span>t1</span></a><a href="/tags/b"><span>t2</span></a></li></ul>'
    '<dl class="pairs pairs--justified"><dt>Replies</dt><dd>1,234</dd></dl>'
    '<dl class="pairs pairs--justified structItem-minor"><dt>Views</dt><dd>1.2K</dd></dl>'
    '<time class="structItem-latestDate u-dt" datetime="2026-03-02T11:30:00+0000">l</time></div>'
    '<div class="structItem structItem--thread"><div class="structItem-title">'
    '<a href="/threads/gamma.102/">Gamma</a></div>'
    '<ul class="structItem-parts"><li><span class="username">Guest bob</span></li>'
    '<li class="structItem-startDate"><time class="u-dt" datetime="bad">d</time></li></ul>'
    '<dl class="pairs pairs--justified"><dt>Replies</dt><dd>12K</dd></dl>'
    '<dl class="pairs pairs--justified structItem-minor"><dt>Views</dt><dd>n/a</dd></dl>'
    '<time class="structItem-latestDate u-dt" datetime="2026-03-02T11:30:00+0000">l</time></div>'
    '</div><ul class="pageNav-main"><li class="pageNav-page"><a>1</a></li><li class="pageNav-page"><a>2</a></li>'
    '<li class="pageNav-page"><a>3</a></li></ul></body></html>')


def _msg(pid, no, author, body=None, reactions=None, time="2026-04-01T08:00:00-0500"):
    out = (f'<article class="message message--post js-post" data-content="post-{pid}" id="js-post-{pid}">'
           f'<div class="message-cell message-cell--user"><h4 class="message-name">{author}</h4></div>'
           '<div class="message-cell message-cell--main"><ul class="message-attribution-opposite">'
           f'<li><a>Share</a></li><li><a>Bookmark</a></li><li><a href="/p">\n {no} </a></li></ul>'
           f'<time class="u-dt" datetime="{time}">t</time>')
    if body is not None:
        out += f'<article class="message-body js-selectToQuote"><div class="bbWrapper">{body}</div></article>'
    if reactions is not None:
        out += f'<div class="reactionsBar"><a class="reactionsBar-link" href="/r">{reactions}</a></div>'
    return out + "</div></article>"


MEMBER = '<a href="/members/ann.7/" class="username" data-user-id="7">ann</a>'
MEMBER2 = '<a href="/members/cid.8/" class="username" data-user-id="8">cid</a>'
QUOTE_LINK = ('<blockquote class="bbCodeBlock bbCodeBlock--quote"><div class="bbCodeBlock-title">'
              '<a href="/goto" class="bbCodeBlock-sourceJump" data-content-selector="#post-11">ann said:</a></div>'
              '<div class="bbCodeBlock-content"><div>quoted <i>words</i></div></div></blockquote>')
QUOTE_NOLINK = ('<blockquote class="bbCodeBlock bbCodeBlock--quote"><div class="bbCodeBlock-title">Some One said:</div>'
                '<div class="bbCodeBlock-content"><div>q</div></div></blockquote>')

THREAD = HEAD + '<div class="p-body">' + "".join([
    _msg(11, "#1", MEMBER, 'Hello &lt;b&gt; <b>Download</b> here'
         '<img src="/a/1.png" alt="one.png"><img src="https://cdn.example.com/2.png" alt="two.png">'
         '<img src="data:image/gif;base64,AAA" alt="gif"><img src="/a/3.png" alt="">'
         '<img src="/a/4.png" alt="one.png">',
         '<bdi>x</bdi>, <bdi>y</bdi> and 266 others'),
    _msg(12, "#2", '<span class="username">Guest bob</span>', QUOTE_LINK + 'reply text', '<bdi>x</bdi>'),
    _msg(13, "#3", MEMBER2, QUOTE_NOLINK + 'more', ''),
    _msg(14, "#4", MEMBER2, None, None),
    _msg(15, "#5", MEMBER, 'x<div class="bbCodeBlock bbCodeBlock--hide bbCodeBlock--hidden">'
         '<div class="bbCodeBlock-title">Hidden</div><div class="bbCodeBlock-content">please reply to see</div></div>'),
]) + '<ul class="pageNav-main"><li class="pageNav-page"><a>1</a></li><li class="pageNav-page"><a>4</a></li></ul>' \
    + "</div></body></html>"

PROFILE = HEAD + ('<div class="memberHeader"><span class="avatarWrapper"><img src="/data/avatars/7.jpg?123" alt="ann">'
                  '</span><h1 class="memberHeader-name"><span class="username">ann</span></h1>'
                  '<div class="memberHeader-blurbContainer">  about &amp; me  </div>'
                  '<dl class="pairs pairs--inline"><dt>Joined</dt><dd><time class="u-dt" datetime="2023-09-04T07:32:54+0000">j</time></dd></dl>'
                  '<div class="pairJustifier"><dl class="pairs pairs--rows"><dt>Messages</dt><dd>1,234</dd></dl></div>'
                  '</div></body></html>')
RESTRICTED = ('<html><head><title> Oops! We ran into some problems. </title></head><body>'
              '<div class="blockMessage">private <b>page</b></div></body></html>')

MARKET_HOME = ('<html><head><title>B</title></head><body><ul class="sidebar categories">'
               '<li><a href="/category/0">Digital Goods</a> \n (1,415)</li>\n  '
               '<li><a href="/category/1"> Guides & Tutorials </a> \n ( 12 )</li>\n '
               '<li><a href="/category/2">Empty</a></li></ul></body></html>')

LISTING = ('<html><head><title>L</title></head><body><table><tbody><tr><td>hdr</td></tr></tbody><tbody>'
           '<tr><td><a href="/items/1"><img src="/img/1.jpg"> Item One </a></td><td>A>>B >> C</td>'
           '<td>Netherlands / Canada</td><td> USD 27.09\n\t</td>'
           '<td><a href="/vendor/v1">vend_one</a> (Level 7) 99.5%</td></tr>'
           '<tr><td><a href="/items/2"><img src="/img/2.jpg"> Two </a></td><td>Accounts</td><td>Unknown</td>'
           '<td> 0.01 BTC </td><td><a href="/vendor/v2">vend_two</a></td></tr>'
           '</tbody></table><ul class="pagination"><li><a class="page-link" href="?page=1">1</a></li>'
           '<li><a class="page-link" href="?page=7">7</a></li><li><a class="page-link" href="?page=2">Next</a></li>'
           '</ul></body></html>')

GOODS = ('<html><head><title>I</title></head><body><div class="titleHeader"><h3> Item One </h3></div>'
         '<div class="tab-pane"> Desc &amp; more </div><div class="col singleItemDetails"><table>'
         '<tr><th>Sold by</th><td><a href="/vendor/v1">vend_one</a></td></tr>'
         '<tr><th>Items Available</th><td> Unlimited </td></tr><tr><th>Item views</th><th> 38 </th></tr>'
         '</table></div><div class="tab-pane">Refund policy: none</div></body></html>')
GOODS2 = GOODS.replace(" Unlimited ", " 5 ").replace("/vendor/v1\">vend_one", "/vendor/v9\">vend_nine")

FEEDBACK = ('<html><head><title>F</title></head><body><div class="tab-pane">'
            '<div class="singleReview"><strong> b***1 </strong><small>Positive</small><small>USD 1.00</small><p>ok &amp; good</p></div>'
            '<div class="singleReview"><strong>b***1</strong><small>Negative</small><small>USD 2.00</small><p>bad</p></div>'
            '</div></body></html>')
NO_FEEDBACK = ('<html><head><title>F</title></head><body><div class="tab-pane">'
               'This particular item has no feedback yet</div></body></html>')

T0 = dt.datetime(2026, 5, 1, 12, 0, 0)


def rows():
    r = []

    def add(seq, platform, url, kind, html, status=200, err=None, enc="utf-8"):
        r.append((seq, platform, url, kind, status, enc, html, T0 + dt.timedelta(minutes=seq), err))

    add(1, "talkhub", F_HOST + "/", "home", HOME)
    add(2, "talkhub", F_HOST + "/forums/general.1/page-3", "topic_list", TOPIC_LIST)
    add(3, "talkhub", F_HOST + "/threads/alpha-beta.101/", "thread", THREAD)
    add(4, "talkhub", F_HOST + "/members/ann.7/", "profile", PROFILE)
    add(5, "talkhub", "HTTPS://TalkHub.example.com/members/bob.9/#top", "profile", RESTRICTED)
    add(6, "bazaar", M_HOST + "/home", "market_home", MARKET_HOME)
    add(7, "bazaar", M_HOST + "/listings?page=3&cat=1", "market_list", LISTING)
    add(8, "bazaar", M_HOST + "/items/1", "goods", GOODS)
    add(9, "bazaar", M_HOST + "/items/1/feedback", "feedback", FEEDBACK)
    add(10, "bazaar", M_HOST + "/items/2/feedback", "feedback", NO_FEEDBACK)
    add(11, "talkhub", F_HOST + "/threads/alpha-beta.101/", "thread", None, status=None, err="timeout")
    add(12, "talkhub", F_HOST + "/threads/cut.5/", "thread", THREAD[:300])
    add(13, "talkhub", F_HOST + "/x", "weird", "<html></html>", status=500)
    add(14, "bazaar", M_HOST + "/items/2", "goods", GOODS2)
    add(15, "bazaar", M_HOST + "/items/1", "goods", GOODS2)
    return r


def raw_df(spark):
    return spark.createDataFrame(rows(), RAW_PAGES)


def raw_pages(spark, pages, day=0):
    """Successful captures of (page kind, url, html), one a minute, numbered from 0."""
    found = [(i, "bazaar" if url.startswith(M_HOST) else "talkhub", url, kind, 200, "utf-8", html,
              T0 + dt.timedelta(days=day, minutes=i), None) for i, (kind, url, html) in enumerate(pages)]
    return spark.createDataFrame(found, RAW_PAGES)
