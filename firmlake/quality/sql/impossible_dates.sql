WITH dated AS (
    SELECT *, min(dt_inicio) FILTER (identificador_mtz_fil = '1') OVER (PARTITION BY cnpj) AS founded
    FROM ${valid_establishments}
)
SELECT cnpj, cnpj_ordem, dt_inicio, dt_st_cadastral, founded,
    concat_ws(',',
        if(dt_inicio > DATE '2023-12-31', 'opened_in_future', NULL),
        if(dt_st_cadastral > DATE '2023-12-31', 'status_in_future', NULL),
        if(dt_st_cadastral < dt_inicio, 'status_before_opening', NULL),
        if(identificador_mtz_fil = '2' AND dt_inicio < founded, 'branch_before_head_office', NULL)) AS findings
FROM dated
WHERE findings <> ''
