"""DuckDB SQL equivalents, where possible, of :mod:`inningscast.queries.training` queries."""

from inningscast.queries.inputs_sql import LINEAR_MODEL

LINEAR_COEFFICIENTS = f"""{LINEAR_MODEL}
SELECT term, coefficient, (SELECT count(*) FROM fitted_rows) AS train_rows FROM coefficients
"""
