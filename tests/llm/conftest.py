import pytest

from kpiwatch.session import share_package


@pytest.fixture(autouse=True)
def importable(spark):
    share_package(spark)
