"""DuckDB statement of the row-validation rules, an independent check for the tests.

Built from the declared schemas: duplicate declared keys, nulls in required columns,
foreign keys without a parent, and texts that are too long.
"""

from marktspur.schemas import KEYS, LENGTHS, REFERENCES, ROW_IDS, TABLES

def _source(table: str) -> str:
    return f"(SELECT DISTINCT * FROM {table})" if table in ("page_items", "target_outcomes", "keyword_items") else table


def _row_key(table: str) -> str:
    if table in ROW_IDS:
        return "concat_ws('/', " + ", ".join(f"{c}::VARCHAR" for c in ROW_IDS[table]) + ")"
    return f"{KEYS[table][0]}::VARCHAR"


def _validation_sql() -> str:
    parts = []
    for table, keys in KEYS.items():
        for key in keys:
            parts.append(f"SELECT '{table}' AS table_name, 'duplicate_key' AS rule, '{key}' AS column_name, "
                         f"{key}::VARCHAR AS row_key FROM {table} WHERE {key} IS NOT NULL "
                         f"GROUP BY {key} HAVING count(*) > 1")
    for table, schema in TABLES.items():
        for field in schema.fields:
            if not field.nullable:
                parts.append(f"SELECT '{table}', 'not_null', '{field.name}', {_row_key(table)} "
                             f"FROM {_source(table)} WHERE {field.name} IS NULL")
    for child, column, parent, parent_column in REFERENCES:
        parts.append(f"SELECT '{child}', 'orphan', '{column}', {_row_key(child)} FROM {_source(child)} c "
                     f"WHERE c.{column} IS NOT NULL AND c.{column} NOT IN "
                     f"(SELECT {parent_column} FROM {parent} WHERE {parent_column} IS NOT NULL)")
    for table, lengths in LENGTHS.items():
        parts += [f"SELECT '{table}', 'too_long', '{column}', {_row_key(table)} FROM {table} WHERE length({column}) > {most}"
                  for column, most in lengths.items()]
    return "SELECT DISTINCT * FROM (\n" + "\nUNION ALL\n".join(parts) + "\n)"


LOAD_VALIDATED_TABLES_SQL = _validation_sql()
