import os
import tempfile

import pytest

from conftest import sf_dir
from fleetlens.sources.tables import MissingInputError, load_tables


def test_missing_tables_and_columns_reported_together(spark):
    src = tempfile.mkdtemp(prefix="fleetlens-test-")
    trips = load_tables(spark, sf_dir("sf0.001"), ["trips"])["trips"]
    trips.drop("route_id", "fleet_id").write.parquet(os.path.join(src, "trips.parquet"))
    with pytest.raises(MissingInputError) as err:
        load_tables(spark, src)
    msg = str(err.value)
    assert "route_id" in msg and "fleet_id" in msg and "maintenance is missing" in msg and "finance is missing" in msg
