SELECT * FROM ${vote_timeline}
