from __future__ import annotations

from collections.abc import Iterator

import pytest

from tests.support import settings


@pytest.fixture
def small_batches(spark) -> Iterator[None]:
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}):
        yield
