WITH RECURSIVE links AS MATERIALIZED ${ownership_links},
reach(owner, owned) AS (
    SELECT * FROM links
    UNION
    SELECT reach.owner, links.owned FROM reach JOIN links ON links.owner = reach.owned
)
SELECT down.owner AS cnpj, min(down.owned) AS ring_id, count(*) AS ring_size,
    down.owner IN (SELECT owner FROM links WHERE owner = owned) AS owns_itself
FROM reach down JOIN reach back ON back.owner = down.owned AND back.owned = down.owner
GROUP BY down.owner
