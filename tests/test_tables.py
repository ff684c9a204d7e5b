"""Bulk CSV load of the campaign spreadsheet: exact round trip and a malformed file."""

import os

import pytest

from pledgeflow.functions.schema import CAMPAIGN_SCHEMA
from pledgeflow.sources import tables
from tests.support import same_multiset, spark_rows


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_csv_load_round_trips_the_campaign_table(spark, data_root, tmp_path, folder):
    original = tables.campaigns(spark, os.path.join(data_root, folder))
    path = str(tmp_path / "export")
    (original.write.option("header", True).option("escape", '"')
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
     .option("timestampNTZFormat", "yyyy-MM-dd HH:mm:ss").csv(path))
    loaded = tables.ingest_table(spark, path)
    assert loaded.schema == CAMPAIGN_SCHEMA
    ok, diff = same_multiset(spark_rows(loaded), spark_rows(original))
    assert ok, diff


def test_csv_load_fails_on_a_malformed_file(spark, tmp_path):
    path = tmp_path / "bad.csv"
    header = ",".join(f.name for f in CAMPAIGN_SCHEMA.fields)
    # Made-up rows for the test: the second has text where the goal should be.
    path.write_text(header + "\n"
                    "1,Solar lamp,Design,Product Design,Kenya,2016-01-02 10:00:00,2016-02-01 10:00:00,"
                    "5000,6200,80,successful\n"
                    "2,Board game,Games,Tabletop Games,Chile,2016-03-02 10:00:00,2016-04-01 10:00:00,"
                    "lots,10,1,failed\n")
    with pytest.raises(Exception):
        tables.ingest_table(spark, str(path)).collect()
