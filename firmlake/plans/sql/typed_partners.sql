SELECT s.* REPLACE (
        CASE WHEN regexp_full_match(dt_entrada, '[0-9]{8}') AND dt_entrada >= '1900'
            THEN try_strptime(dt_entrada, '%Y%m%d')::DATE END AS dt_entrada),
    q.descricao AS qualificacao
FROM (SELECT DISTINCT * FROM socios) s
LEFT JOIN ${qualification_names} q ON s.cod_qualificacao = q.cod_qualificacoes
