import pytest
from pyspark.sql import DataFrame

from tests.llm import made_up


@pytest.fixture(scope="session")
def odd_rows() -> list[tuple]:
    return made_up.make_edge_case_rows()


@pytest.fixture(scope="session")
def odd_documents(spark, odd_rows) -> DataFrame:
    return made_up.make_documents_df(spark, odd_rows)


@pytest.fixture(scope="session")
def no_documents(spark) -> DataFrame:
    return made_up.make_documents_df(spark, [])
