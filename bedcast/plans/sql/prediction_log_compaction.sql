SELECT DISTINCT * FROM forecast_scores
