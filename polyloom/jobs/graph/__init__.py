"""Jobs on the graph of people, products, companies and skills."""
