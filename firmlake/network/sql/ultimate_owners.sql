WITH RECURSIVE links AS MATERIALIZED (SELECT * FROM ${ownership_links} WHERE owner <> owned),
below(cnpj, ultimate_owner, depth) USING KEY (cnpj, ultimate_owner) AS (
    SELECT owned, owner, 1 FROM links WHERE owner NOT IN (SELECT owned FROM links)
    UNION ALL
    SELECT DISTINCT links.owned, frontier.ultimate_owner, frontier.depth + 1
    FROM below frontier
    JOIN links ON links.owner = frontier.cnpj
    ANTI JOIN recurring.below known ON known.cnpj = links.owned AND known.ultimate_owner = frontier.ultimate_owner
)
SELECT * FROM below
