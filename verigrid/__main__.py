from verigrid.cli import main

main()
