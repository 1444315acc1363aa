SELECT * FROM facebook_adset
