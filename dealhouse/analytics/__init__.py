"""Sales reports over current deals, accounts, contacts and the deal history."""
