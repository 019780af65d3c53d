"""Search queries over a folder of source tables or a warehouse."""

from pyspark.sql import DataFrame, SparkSession

from roadrisk.dataset import Dataset, Source
from roadrisk.search import batch, single
from roadrisk.search.single import Search

MIDNIGHT_INJURIES = Search(severity="A2", hour=0)
BUSIEST_DISTRICT = Search(district="03雲汀區")


def search_accidents(
    spark: SparkSession, data_dir: Source, search: Search = MIDNIGHT_INJURIES
) -> DataFrame:
    """Return all accidents that match the search criteria."""
    return single.find_accidents(
        Dataset(spark, data_dir, with_ids=True).searchable, search
    )


def accident_page(
    spark: SparkSession,
    data_dir: Source,
    search: Search = BUSIEST_DISTRICT,
    limit: int = 100,
    offset: int = 100,
) -> DataFrame:
    """Return one page of results (the second by default) in chronological order, with the total match count."""
    accidents = Dataset(spark, data_dir, with_ids=True).searchable
    page = single.page(
        accidents,
        search,
        limit,
        offset,
        without_ids=Dataset(spark, data_dir).searchable,
    )
    return page.items.selectExpr("*", f"{page.total}L AS total")


def answer_search_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate and run the stored batch of paginated search requests."""
    dataset = Dataset(spark, data_dir, with_ids=True)
    return batch.run_search_requests(
        dataset.accidents, dataset.source("search_requests")
    )
