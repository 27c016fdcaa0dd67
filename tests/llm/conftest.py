import pytest

from tests.llm.corpus import EDGE_CASE_ROWS, make_documents_df, with_conflicting_columns
from tests.support import settings


@pytest.fixture(autouse=True, scope="package")
def few_partitions(spark):
    """Use three shuffle partitions so the shuffle-heavy corpus jobs stay distributed but run quickly."""
    with settings(spark, {"spark.sql.shuffle.partitions": "3"}):
        yield


@pytest.fixture
def odd_documents(spark):
    return with_conflicting_columns(make_documents_df(spark, EDGE_CASE_ROWS))
