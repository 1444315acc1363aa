SELECT * FROM facebook_campaign
