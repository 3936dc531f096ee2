"""Small built rows for the edge cases an ingestion run must get right: cursor ties and
NULLs, integer watermarks given as text, upper-case enumerations, default delimiters and
the fixed upper bound of a run."""

import datetime as dt
import decimal

from pyspark.sql import Row

from keelson.contracts import Contract
from keelson.sources import files as fs

SCHEMA = ("invoiceno string, stockcode string, description string, quantity bigint, invoicedate timestamp_ntz, "
          "unitprice decimal(10,4), customerid string, country string")
FIELDS = ["invoiceno", "stockcode", "description", "quantity", "invoicedate", "unitprice", "customerid", "country"]


def sample(spark):
    t26, t28 = dt.datetime(2010, 12, 1, 8, 26), dt.datetime(2010, 12, 1, 8, 28)
    rows = [(f"5363{i}", f"S{i}", "ITEM", 6, t26, decimal.Decimal("2.55"), "17850", "United Kingdom") for i in range(7)]
    rows += [("536366", "22633", "HAND WARMER", 6, t28, decimal.Decimal("1.85"), None, "United Kingdom"),
             ("536366", "22632", "HAND WARMER", 6, t28, decimal.Decimal("1.85"), None, "United Kingdom"),
             ("C536379", "D", "Discount", -1, None, decimal.Decimal("27.5"), "14527", "United Kingdom")]
    return spark.createDataFrame(rows, SCHEMA)


def test_enumerations_are_lower_cased():
    c = Contract.from_row(Row(contract_id=4, entity_name="transactions", version="2.0", source_type="RDBMS",
                              primary_keys=["invoiceno"], fields=[Row(name="invoiceno", type="STRING", nullable=None)],
                              load_mode="WATERMARK", watermark_type="Timestamp", file_type=None, delimiter=None,
                              ingestion_timeout_seconds=None))
    assert (c.source_type, c.load_mode, c.watermark_type) == ("rdbms", "watermark", "timestamp")
    assert c.fields[0].nullable is True and c.csv_delimiter == "," and c.timeout_seconds == 180


def test_missing_delimiter_defaults_to_comma(spark):
    files = spark.createDataFrame([("a.csv", None, dt.datetime(2024, 1, 1), "id,name\n1,x\n")],
                                  "file_name string, delimiter string, modified_at timestamp, body string")
    assert [r.fields for r in fs.csv_rows(files).collect()] == [["1", "x"]]
