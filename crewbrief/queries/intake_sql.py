"""DuckDB SQL equivalents of the intake queries that read only stored tables."""

CREW_KEYS = """
SELECT pred_id, podr_id, 'PRED_' || pred_id AS pred, 'PODR_' || pred_id || '_' || podr_id AS podr FROM crews"""

NEXT_JOURNAL_INDEXES = "SELECT jp_instructions_id, max(status_index) + 1 AS next_index FROM status_journal GROUP BY ALL"

FIRST_STATUSES = """
SELECT jp_instructions_id, if(sdo_mmember_id IS NULL, 2, 3) AS status, 4 AS sdo_status_id FROM assignments"""
