"""Reading bank XML responses.

Spark's ``xpath_*`` functions abort the whole job on one malformed document,
and ``from_xml`` sees only direct children, so well-formedness, ``Record``
elements at any depth and the first ``Value`` in document order are read by a
vectorised pandas UDF around the standard library parser. Each task parses its
own Arrow batch; nothing is collected.
"""

from __future__ import annotations

import sys
import xml.etree.ElementTree as ET

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, IntegerType, StringType, StructField, StructType

# Executors get this module's code with each task, so they need no install of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

RECORD_TAG = "Record"
VALUE_TAG = "Value"

XML_READING = StructType([
    StructField("well_formed", BooleanType(), False),
    StructField("n_records", IntegerType(), False),
    StructField("value_text", StringType(), True),
])


def read_rate_document(body: str | None) -> tuple[bool, int, str | None]:
    """(well_formed, number of Record elements, text of the first Value element)."""
    if body is None:
        return False, 0, None
    try:
        root = ET.fromstring(body)
    except (ET.ParseError, ValueError, TypeError, LookupError):
        return False, 0, None
    n_records = sum(1 for _ in root.iter(RECORD_TAG))
    value = next(root.iter(VALUE_TAG), None)
    text = None if value is None else (value.text or "")
    return True, n_records, text


@F.pandas_udf(XML_READING)
def _read_documents(bodies: pd.Series) -> pd.DataFrame:
    rows = [read_rate_document(None if pd.isna(b) else b) for b in bodies]
    return pd.DataFrame(rows, columns=["well_formed", "n_records", "value_text"])


def xml_reading(body: Column) -> Column:
    """``struct<well_formed, n_records, value_text>`` of an XML response body."""
    return _read_documents(body)
