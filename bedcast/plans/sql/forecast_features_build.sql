{features_all}
SELECT * FROM features
