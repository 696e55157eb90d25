"""Ad hoc profiling through spark.sql over the tables registered as views."""

from __future__ import annotations

from quire.jobs import staging
from quire.sources.tables import register_views


def test_profile_statements_agree_with_the_profile_job(spark, sf01):
    names = register_views(spark, sf01)
    assert {"raw_books", "books_fact", "books_details", "category_info", "rating_info",
            "availability_info", "product_type"} <= set(names)
    profile = {r.metric: r.value for r in staging.profile_staging(spark, sf01).collect()}
    assert spark.sql("select count(*) from raw_books").first()[0] == profile["rows"]
    assert spark.sql("select count(*) from raw_books where price = price_incl_tax").first()[0] \
        == profile["price_eq_incl"]
    assert spark.sql("select count(*) from raw_books where price_excl_tax = price_incl_tax"
                     ).first()[0] == profile["excl_eq_incl"]
    for column in staging.PROFILED:
        n = spark.sql(f"select distinct {column} from raw_books").count()
        assert n == profile[f"distinct_{column}"], column
    for table in ("books_fact", "books_details", "category_info", "rating_info",
                  "availability_info", "product_type"):
        assert spark.sql(f"select * from {table}").count() == spark.table(table).count()
