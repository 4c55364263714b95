from verigrid.cli import main
from verigrid.llm import queries

main(modules=[queries])
