WITH located AS (
    SELECT v, list_position(list_transform(v, lambda field: contains(field, '";"')), true) AS p
    FROM (SELECT [*COLUMNS(*)] AS v FROM estabelecimentos WHERE dt_st_especial IS NULL)
), repaired AS (
    SELECT v[1:p - 1]
        || [nullif(v[p][1:instr(v[p], '";"') - 1], ''), nullif(v[p][instr(v[p], '";"') + 3:], '')]
        || v[p + 1:29] AS f
    FROM located
    WHERE p IS NOT NULL
)
SELECT * FROM estabelecimentos WHERE false
UNION ALL
SELECT f[1], f[2], f[3], f[4], f[5], f[6], f[7], f[8], f[9], f[10], f[11], f[12], f[13], f[14], f[15],
    f[16], f[17], f[18], f[19], f[20], f[21], f[22], f[23], f[24], f[25], f[26], f[27], f[28], f[29], f[30]
FROM repaired
