"""Relational building blocks Spark lacks as one call: checked broadcasts,
prefix joins, the time-bucket bridge, graph iterations and calendars."""
