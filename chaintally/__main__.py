from chaintally.cli import main

main()
