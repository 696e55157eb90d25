"""The extraction pass over stored pages, run by ``mapInArrow`` on executors.

Each Arrow batch of stored fetches goes in; the same rows come out with the key columns
passed through untouched and two struct columns filled in: ``listing`` for listing
pages and ``detail`` for detail pages, each only when the fetch succeeded (status 200).
The HTML itself is not passed on, so what is shuffled afterwards is the compact reading
of each page, not its markup. A batch is read in slices, so the memory of a reader depends
on neither the size of the table nor that of a batch.
"""

from __future__ import annotations

from pyspark.sql.types import (ArrayType, BooleanType, IntegerType, StringType, StructField,
                               StructType)

from quire.functions import markup

CARD = StructType([
    StructField("card_pos", IntegerType()), StructField("title", StringType()),
    StructField("price_text", StringType()), StructField("rating_word", StringType()),
    StructField("availability_text", StringType()), StructField("book_url", StringType()),
    StructField("book_thumbnail_url", StringType()), StructField("reason", StringType()),
])
LISTING = StructType([
    StructField("cards", IntegerType()), StructField("has_next", BooleanType()),
    StructField("items", ArrayType(CARD)),
])
ATTRIBUTE = StructType([
    StructField("header", StringType()), StructField("value", StringType()),
    StructField("occurrences", IntegerType()),
])
DETAIL = StructType([
    StructField("category", StringType()), StructField("product_description", StringType()),
    StructField("attributes", ArrayType(ATTRIBUTE)), StructField("has_table", BooleanType()),
    StructField("reason", StringType()),
])

# Input columns the pass needs besides the pass-through keys.
HTML, URL, STATUS, KIND = "html", "url", "status", "kind"
#: Bytes of markup read before their readings are handed on.
SLICE_BYTES = 1_000_000


def output_schema(keys: StructType) -> StructType:
    return StructType(list(keys.fields) + [StructField("listing", LISTING),
                                           StructField("detail", DETAIL),
                                           StructField("rejected_html", StringType())])


def slices(batch):
    """Parts of an Arrow batch with about ``SLICE_BYTES`` of markup; a longer page comes alone."""
    import pyarrow.compute

    start = total = 0
    for row, size in enumerate(pyarrow.compute.binary_length(batch.column(HTML)).to_pylist()):
        if row > start and total + (size or 0) > SLICE_BYTES:
            yield batch.slice(start, row - start)
            start, total = row, 0
        total += size or 0
    if start < batch.num_rows:
        yield batch.slice(start)


def read_pages(batches, key_names: list[str]):
    """Arrow batches of (keys..., html) to batches of (keys..., listing, detail)."""
    import pyarrow as pa
    from pyspark.sql.pandas.types import to_arrow_type

    listing_type = to_arrow_type(LISTING)
    detail_type = to_arrow_type(DETAIL)
    for batch in (part for whole in batches for part in slices(whole)):
        html = batch.column(HTML).to_pylist()
        urls = batch.column(URL).to_pylist()
        status = batch.column(STATUS).to_pylist()
        kinds = batch.column(KIND).to_pylist()
        listings, details, rejected = [], [], []
        for page, url, code, kind in zip(html, urls, status, kinds):
            listing = detail = None
            bad = False
            if code == 200 and kind == "listing":
                listing = markup.read_listing(page, url)
                bad = any(card["reason"] is not None for card in listing["items"])
            elif code == 200:
                detail = markup.read_detail(page)
                bad = detail["reason"] is not None
            listings.append(listing)
            details.append(detail)
            # Markup travels on only for pages set aside, so it can be quarantined as is.
            rejected.append(page if bad else None)
        columns = [batch.column(name) for name in key_names]
        columns += [pa.array(listings, type=listing_type), pa.array(details, type=detail_type),
                    pa.array(rejected, type=pa.string())]
        yield pa.RecordBatch.from_arrays(
            columns, names=key_names + ["listing", "detail", "rejected_html"])
