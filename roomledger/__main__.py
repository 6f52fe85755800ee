from roomledger.cli import main

main()
