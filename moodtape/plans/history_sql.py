"""DuckDB SQL reference query for the ``history`` job."""

HISTORY_INDEX_BUILD = """
SELECT 'url_text' AS table_name, count(*) AS indexed_rows FROM url_text
UNION ALL SELECT 'page_captures', count(*) FROM page_captures
UNION ALL SELECT 'model_replies', count(*) FROM model_replies
"""
