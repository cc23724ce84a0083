SELECT update_id,
    CASE WHEN change_kind = 'D' THEN 'removal' WHEN is_valid THEN 'accepted' ELSE 'rejected' END AS outcome,
    cnpj, cnpj_ordem, changed_at,
    if(outcome = 'accepted', try_cast(st_cadastral AS INTEGER), NULL) AS st_cadastral,
    if(outcome = 'accepted', try_strptime(dt_inicio, '%Y%m%d')::DATE, NULL) AS dt_inicio,
    if(outcome = 'accepted', descricao, NULL) AS municipio
FROM (SELECT DISTINCT *, ${establishment_rule} AS is_valid FROM establishment_updates) u
LEFT JOIN ${municipality_names} m USING (cod_municipio)
