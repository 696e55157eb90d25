"""Render small catalogue sites as stored fetches, for extraction round trips.

All sites, titles and prices here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
from html import escape

T0 = dt.datetime(2026, 3, 1, 12, 0, 0)


def card(slug, title=None, price="£10.00", rating="Three", stock="In stock",
         stock_class="instock availability", with_img=True, with_link=True):
    title_attr = "" if title is None else f' title="{escape(title)}"'
    img = f'<img src="../media/{slug}.jpg" alt="x">' if with_img else ""
    link = (f'<h3><a href="{slug}/index.html"{title_attr}>short</a></h3>' if with_link
            else "<h3>no link</h3>")
    star = f'<p class="star-rating {rating}"></p>' if rating is not None else '<p class="star-rating"></p>'
    return (f'<article class="product_pod"><div>{img}</div>{star}{link}'
            f'<div><p class="price_color">{escape(price)}</p>'
            f'<p class="{stock_class}"><i></i>\n   {escape(stock)}\n </p></div></article>')


def listing(cards, next_link=True):
    nxt = '<ul class="pager"><li class="next"><a href="x.html">next</a></li></ul>' if next_link else ""
    return f"<html><body><ol>{''.join(f'<li>{c}</li>' for c in cards)}</ol>{nxt}</body></html>"


def detail(category="Poetry", description="A &amp; B", attrs=None, crumbs=True, table=True,
           bad_row=False):
    if attrs is None:
        attrs = [("UPC", "u1"), ("Product Type", "Books"), ("Price (excl. tax)", "£8.00"),
                 ("Price (incl. tax)", "£10.00"), ("Tax", "£2.00"),
                 ("Availability", "In stock (22 available)"), ("Number of reviews", "3")]
    items = ["<li>Home</li>", "<li>Books</li>"]
    if category is not None:
        items.append(f"<li>\n <a>{escape(category)}</a> </li>")
        items.append("<li>Item</li>")
    bc = f'<ul class="breadcrumb">{"".join(items)}</ul>' if crumbs else "<ul><li>a</li></ul>"
    desc = (f'<div id="product_description"><h2>About</h2></div><h4>x</h4><p> {description} </p>'
            if description is not None else "")
    rows = "".join(f"<tr><th>{escape(h)}</th><td>{escape(v)}</td></tr>" for h, v in attrs)
    if bad_row:
        rows += "<tr><th>Broken</th></tr>"
    tbl = f'<table class="table table-striped">{rows}</table>' if table else ""
    return f"<html><body>{bc}<article>{desc}{tbl}</article></body></html>"


def row(crawl_id, url, html, status=200, minutes=0):
    return (crawl_id, url, status, html, T0 + dt.timedelta(minutes=minutes))
