"""Jobs: each reads the input tables of one folder and returns the DataFrame a
data team asks for. Stateless jobs are lazy; stage jobs commit their tables."""
