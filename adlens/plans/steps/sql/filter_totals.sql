SELECT * FROM (${sum_by}) WHERE COLUMNS('^total_') > 0
