SELECT keyword, sentiment::DOUBLE AS sentiment, weighted::DOUBLE AS weighted, count
FROM keyword_current
