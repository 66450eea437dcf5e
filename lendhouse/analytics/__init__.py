"""Analytics beyond the marts: demand, client behaviour, loan portfolio, approximate metrics and entity resolution."""
