"""DuckDB SQL for the field catalog and nested values of landed market records."""

from quotemill.sources.responses_sql import (
    ACCEPTED_RESPONSES,
    VALID_RESPONSES,
    raw_market_records_sql,
    market_records_sql,
)

_SCALARS = f"""(
    WITH RECURSIVE nodes AS (
        SELECT load_id, item_no, record ->> 'id' AS id, 0 AS depth, 'market_data' AS table_name,
               []::VARCHAR[] AS indexes, []::VARCHAR[] AS keys, record AS node
        FROM {raw_market_records_sql(VALID_RESPONSES)}
        UNION ALL
        SELECT load_id, item_no, parent.id, depth + 1,
               if(is_list, concat(table_name, '__', array_to_string(keys, '__')), table_name),
               if(is_list, list_append(indexes, child.key), indexes),
               if(is_list, [], list_append(keys, child.key)), child.value
        FROM (SELECT *, json_type(node) = 'ARRAY' AS is_list FROM nodes
              WHERE json_type(node) IN ('ARRAY', 'OBJECT')) parent, json_each(node) child
    )
    SELECT *, CASE json_type(node) WHEN 'VARCHAR' THEN 'string' WHEN 'BOOLEAN' THEN 'boolean'
                                   ELSE 'double' END AS kind
    FROM nodes WHERE json_type(node) NOT IN ('ARRAY', 'OBJECT', 'NULL'))"""

FIELD_CATALOG = f"""
    SELECT array_to_string(keys, '__') AS column_name,
           if(count(DISTINCT kind) = 1, min(kind), 'string') AS column_type,
           min(load_id) AS first_load_id, max(load_id) AS last_load_id,
           count(DISTINCT (load_id, item_no)) AS filled_records
    FROM {_SCALARS} WHERE indexes = [] GROUP BY column_name"""

NESTED_VALUES = f"""
    SELECT load_id, item_no, id, table_name,
           if(indexes = [], '', array_to_string(indexes, '.')) AS list_path,
           if(keys = [], 'value', array_to_string(keys, '__')) AS column_name,
           if(kind = 'double', node, NULL)::DOUBLE AS number_value,
           if(kind = 'double', NULL, node ->> '$') AS text_value
    FROM {_SCALARS} WHERE depth > 1"""

CURRENT_LIST_VALUES = f"""
    WITH winners AS (
        SELECT id, load_id, item_no FROM ({market_records_sql(ACCEPTED_RESPONSES)})
        QUALIFY row_number() OVER (
            PARTITION BY id ORDER BY load_id DESC, last_updated DESC NULLS LAST, item_no DESC) = 1
    )
    SELECT id, load_id, table_name, list_path, column_name, number_value, text_value
    FROM winners JOIN ({NESTED_VALUES}) USING (id, load_id, item_no)
    WHERE list_path != '' AND NOT EXISTS (
        FROM market_data coin WHERE coin.id = winners.id AND coin.load_id > winners.load_id)"""
