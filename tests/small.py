"""Small tables for tests, made up row by row."""

from loyalspark.sources import schemas
from loyalspark.sources.model import Model, model_from_frames


def small_model(spark, **tables: list[dict]) -> Model:
    """A model over rows that name only the columns that matter; the others are NULL."""
    frames = {}
    for name, schema in schemas.ALL_TABLES.items():
        rows = [tuple(r.get(c) for c in schema.fieldNames()) for r in tables.get(name, [])]
        loose = type(schema)([type(f)(f.name, f.dataType, True) for f in schema.fields])
        frames[name] = spark.createDataFrame(rows, loose)
    return model_from_frames(spark, frames)
