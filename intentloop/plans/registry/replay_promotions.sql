WITH RECURSIVE history AS (
    SELECT model_name, version, f1_macro,
           row_number() OVER (PARTITION BY model_name ORDER BY version) AS turn
    FROM {{scored_versions}}
    WHERE f1_macro IS NOT NULL
), played AS (
    SELECT *, version AS champion_version, f1_macro AS champion_f1 FROM history WHERE turn = 1
    UNION ALL
    SELECT h.*,
           if(h.f1_macro >= champion_f1 + 0.015::DOUBLE, h.version, champion_version),
           if(h.f1_macro >= champion_f1 + 0.015::DOUBLE, h.f1_macro, champion_f1)
    FROM played p JOIN history h ON h.model_name = p.model_name AND h.turn = p.turn + 1
)
SELECT model_name, version, f1_macro, version = champion_version AS promoted,
       champion_version, champion_f1
FROM played
