${both_platforms}
