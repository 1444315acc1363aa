SELECT *, ${tag} AS utm_campaign FROM (${both_platforms})
