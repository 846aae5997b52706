-- Current state of casinos, currencies and the game catalog.
WITH c AS (
    SELECT casino_id AS k, is_test AS flag, version, is_deleted,
           row_number() OVER (PARTITION BY casino_id ORDER BY version DESC, is_deleted DESC) AS rn FROM casinos
),
y AS (
    SELECT symbol AS k, is_fun AS flag, version, is_deleted,
           row_number() OVER (PARTITION BY symbol ORDER BY version DESC, is_deleted DESC) AS rn FROM currencies
),
g AS (
    SELECT game_id AS k, CAST(NULL AS BOOLEAN) AS flag, version, is_deleted,
           row_number() OVER (PARTITION BY game_id ORDER BY version DESC, is_deleted DESC) AS rn FROM games
)
SELECT 'casinos' AS dimension, k AS dim_key, flag, version FROM c WHERE rn = 1 AND NOT is_deleted
UNION ALL SELECT 'currencies', k, flag, version FROM y WHERE rn = 1 AND NOT is_deleted
UNION ALL SELECT 'games', k, flag, version FROM g WHERE rn = 1 AND NOT is_deleted
