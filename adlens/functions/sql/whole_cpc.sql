CASE WHEN clicks > 0 THEN spend // clicks WHEN clicks < 0 AND spend IS NOT NULL THEN 0 END
