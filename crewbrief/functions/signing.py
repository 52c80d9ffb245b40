"""Sign and percent-encode learning-service URLs."""

import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import concat, lit, md5, replace, unhex, url_encode

# Besides ASCII letters, digits and "-._", the service expects these characters unencoded.
_URL_SAFE_CHARS = "~/:?=&"


def secret_column(spark: SparkSession, secret: str) -> Column:
    """Return ``secret`` as a scalar subquery, since a literal would leak into query plans and event logs."""
    return spark.createDataFrame(pa.table({"value": [secret]})).scalar()


def signature(plain_url: Column, secret: Column) -> Column:
    """Return the uppercase hex MD5 of an unencoded URL with the secret appended as its last parameter."""
    return F.hex(unhex(md5(concat(plain_url, lit("&secretkey="), secret))))


def percent_encode(url: Column) -> Column:
    """Percent-encode a full URL, leaving its delimiters unencoded."""
    encoded = url_encode(url)
    form_encoding_fixes = {
        "+": "%20",
        "*": "%2A",
        **{f"%{ord(char):02X}": char for char in _URL_SAFE_CHARS},
    }
    for old, new in form_encoding_fixes.items():
        encoded = replace(encoded, lit(old), lit(new))
    return encoded
