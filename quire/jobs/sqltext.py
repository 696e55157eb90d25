"""SQL text pieces (DuckDB dialect) shared by the statements kept beside the jobs."""

from __future__ import annotations

from quire.functions.text import NUMBER_GRAMMAR, WHITESPACE_CLASS

WS = WHITESPACE_CLASS


def strip(x: str) -> str:
    return f"regexp_replace({x}, '^{WS}+|{WS}+$', '', 'g')"


def rstrip(x: str) -> str:
    return f"regexp_replace({x}, '{WS}+$', '', 'g')"


def clean_money(x: str) -> str:
    return strip(f"replace({x}, 'Â', '')")


def number_after(t: str, symbol: str) -> str:
    rest = strip(f"replace({t}, '{symbol}', '')")
    return (f"(CASE WHEN regexp_matches({rest}, '{NUMBER_GRAMMAR}') "
            f"THEN TRY_CAST({rest} AS DOUBLE) END)")


def cents_exact(x: str) -> str:
    return f"(CAST(printf('%.2f', {x}) AS DOUBLE))"


def pounds(x: str) -> str:
    t = clean_money(x)
    return (f"(CASE WHEN starts_with({t}, '£') THEN {number_after(t, '£')} "
            f"WHEN starts_with({t}, '$') THEN {cents_exact(number_after(t, '$') + ' * 0.75')} END)")


def rating(x: str) -> str:
    return (f"(CASE {x} WHEN 'One' THEN 1 WHEN 'Two' THEN 2 WHEN 'Three' THEN 3 "
            f"WHEN 'Four' THEN 4 WHEN 'Five' THEN 5 ELSE 0 END)")


def in_stock(x: str) -> str:
    return f"coalesce(contains({x}, 'In stock'), false)"


def stored(x: str) -> str:
    """Round half away from zero from the shortest decimal text of a double."""
    return f"TRY_CAST(CAST({x} AS VARCHAR) AS DECIMAL(10,2))"


def host(x: str) -> str:
    auth = f"regexp_extract({x}, '^[A-Za-z][A-Za-z0-9+.\\-]*://([^/?#]*)', 1)"
    return f"regexp_replace(regexp_replace({auth}, '^.*@', ''), ':[0-9]*$', '')"


RECORD_FIELDS_SQL = ("title, price, rating, availability, category, book_url, "
                     "book_thumbnail_url, product_description, upc, product_type, "
                     "price_excl_tax, price_incl_tax, tax, available_quantity, no_of_reviews")

MONEY = ("price", "price_excl_tax", "price_incl_tax", "tax")


def dedup_cte(source: str = "scraped_books") -> str:
    """Deduplicated records keeping the first (page_no, card_pos) of each group."""
    return (f"SELECT fk.p AS page_no, fk.c AS card_pos, copies, {RECORD_FIELDS_SQL} FROM ("
            f"SELECT min({{'p': page_no, 'c': card_pos}}) AS fk, count(*) AS copies, "
            f"{RECORD_FIELDS_SQL} FROM {source} GROUP BY ALL)")


def imputed_cte(source: str = "scraped_books") -> str:
    """Deduplicated, converted, titled records with category means filled in."""
    conv = ", ".join(f"{pounds(c)} AS {c}" for c in MONEY)
    means = ", ".join(
        f"CAST(sum(TRY_CAST({c} AS DECIMAL(38,10))) AS DOUBLE) / count(TRY_CAST({c} AS DECIMAL(38,10))) AS m_{c}"
        for c in MONEY)
    filled = ", ".join(f"coalesce(t.{c}, m.m_{c}) AS {c}" for c in MONEY)
    keep = ("title, rating, availability, category, book_url, book_thumbnail_url, "
            "product_description, upc, product_type, available_quantity, no_of_reviews")
    return f"""
    d AS ({dedup_cte(source)}),
    c AS (SELECT page_no, card_pos, {keep}, {conv}
          FROM d WHERE title IS NOT NULL),
    m AS (SELECT category, count(*) AS rows, {means} FROM c WHERE category IS NOT NULL
          GROUP BY category),
    i AS (SELECT t.page_no, t.card_pos, {', '.join('t.' + k.strip() for k in keep.split(','))},
                 {filled},
                 {' + '.join(f'CAST(t.{c} IS NULL AND m.m_{c} IS NOT NULL AS INTEGER)' for c in MONEY)} AS filled
          FROM c t LEFT JOIN m ON t.category = m.category)"""


def clean_cte(source: str = "scraped_books") -> str:
    """The cleaned records, with both violation flags."""
    return imputed_cte(source) + f""",
    f AS (SELECT *,
            coalesce(abs((price_incl_tax - tax) - price_excl_tax) > 0.01, false) AS net_violation,
            coalesce(abs(price - price_incl_tax) > 0.01, false) AS list_violation
          FROM i),
    k AS (SELECT page_no, card_pos, title,
            CASE WHEN list_violation THEN price_incl_tax ELSE price END AS price,
            {rating('rating')} AS rating, {in_stock('availability')} AS availability,
            coalesce(category, 'Others') AS category, book_url, book_thumbnail_url,
            product_description, upc, coalesce(product_type, 'Books') AS product_type,
            CASE WHEN net_violation THEN price_incl_tax - tax ELSE price_excl_tax END AS price_excl_tax,
            price_incl_tax, tax,
            coalesce(TRY_CAST(TRY_CAST(available_quantity AS DOUBLE) AS INTEGER), 0) AS available_quantity,
            no_of_reviews, net_violation, list_violation
          FROM f)"""
