"""Order-independent content fingerprint of a DataFrame.

Every row is encoded null-safely (a JSON object in which a NULL field is absent, so NULL
differs from empty text and from zero) and hashed with SHA-256.  The 256-bit row hashes
are summed as four 64-bit limbs in exact decimal arithmetic: the sum of a multiset does
not depend on row order, partitioning or file layout, and a repeated row counts twice.
Only the four limb sums and the row count reach the driver, where they are hashed once
more together with the column names and types.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LIMBS = 4


def content_digest(df: DataFrame) -> dict:
    """{rows, columns, content_digest} of ``df``."""
    row_hash = F.sha2(F.to_json(F.struct(*[F.col(c) for c in df.columns])), 256)
    limbs = [F.conv(F.substring(row_hash, 1 + 16 * i, 16), 16, 10).cast("decimal(38,0)")
             for i in range(LIMBS)]
    r = df.select(*[v.alias(f"l{i}") for i, v in enumerate(limbs)]).agg(
        F.count(F.lit(1)).alias("rows"),
        *[F.coalesce(F.sum(f"l{i}"), F.lit(0)).alias(f"s{i}") for i in range(LIMBS)]).first()
    schema_text = ",".join(f"{f.name}:{f.dataType.simpleString()}" for f in df.schema.fields)
    payload = "|".join([schema_text, str(r["rows"])] + [str(r[f"s{i}"]) for i in range(LIMBS)])
    return {"rows": int(r["rows"]), "columns": len(df.columns),
            "content_digest": hashlib.sha256(payload.encode("utf-8")).hexdigest()}
