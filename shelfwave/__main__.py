from shelfwave.cli import main

main()
